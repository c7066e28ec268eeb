"""Parse a web page into a well-nested structure of block elements and text nodes.

Inline tags are flattened into the text, scripts and comments are dropped, and missing end tags
are inferred, so that even malformed HTML always produces a tree.
"""

import html
import re
from collections.abc import Container
from functools import lru_cache

TEXT = "#text"

# Tags grouped by role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre ul".split()
)
LAYOUT_TAGS = frozenset("center div section table tbody td tfoot th thead tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav".split()
)
_BLOCK_TAGS = (
    PROSE_TAGS
    | LAYOUT_TAGS
    | _BOILERPLATE_TAGS
    | frozenset("article details main summary".split())
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas label noscript object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset("body head html".split())

# The open tags that each start tag implicitly closes, and the scope boundaries that stop the search for them.
_IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "tr": {"tr"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
}
_SCOPE_TAGS = frozenset("dl menu ol table ul".split())

# Keywords in a class, id or role that indicate boilerplate rather than article content.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies reply share sidebar social sponsor sponsored subscribe widget""".split()
)

# As in browsers, elements beyond the depth limit are attached to the deepest element that remains open.
_MAX_NESTING_DEPTH = 100

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|title|textarea|iframe)(?=[\s/>])(?:[^>]*/>|.*?(?:</\1\s*>|\Z))
    |<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
    |<[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_ATTRIBUTE_PREFILTER = re.compile("class|id|role|style", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Node:
    """An element with its children (``parts``), or a text node. Nodes with equal labels can align across pages."""

    __slots__ = (
        "tag",
        "label",
        "is_furniture",
        "parts",
        "text",
        "chars",
        "link_chars",
        "has_headline",
    )

    def __init__(
        self,
        tag: str,
        label: str,
        is_boilerplate: bool = False,
        text: str = "",
        link_chars: int = 0,
    ):
        self.tag = tag
        self.label = label
        self.is_furniture = is_boilerplate
        self.parts: list[Node] = []
        self.text = text
        self.chars = len(text)
        self.link_chars = min(link_chars, len(text))
        self.has_headline = tag in ("h1", "main")


def parse_html(page: str | None) -> Node:
    tokens = _TOKEN.split(page or "")
    builder = _TreeBuilder()
    builder.add_text(tokens[0])
    for slash, tag, attributes, text in zip(
        tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5], strict=True
    ):
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


@lru_cache(4096)
def _parse_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Return the first class, id or role token, whether those mark boilerplate, and whether the element is hidden."""
    values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    words = re.findall(
        "[a-z]+", re.sub(r"\b(?:has|with|no|tag|category)-\S+", "", names)
    )
    style = values.get("style", "").replace(" ", "")
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or "display:none" in style
    )
    return (
        re.sub("[0-9]+$", "", names.split()[0]) if words else "",
        not _BOILERPLATE_KEYWORDS.isdisjoint(words),
        is_hidden,
    )


class _TreeBuilder:
    def __init__(self):
        self._open = [Node("body", "body")]
        self._texts: list[str] = []
        self._link_chars, self._in_link = 0, False
        self._muted_tag = ""
        self._muted_depth = 0
        self._muted_blocks = 0

    def add_text(self, text: str) -> None:
        if self._muted_depth:
            return
        if "&" in text:
            text = html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
        self._texts.append(text)
        self._link_chars += self._in_link * len(text)

    def start(self, tag: str, attributes: str) -> None:
        if self._muted_depth:
            self._muted_depth += tag == self._muted_tag
            self._muted_blocks += tag in _BLOCK_TAGS
        elif tag in _BLOCK_TAGS:
            self._start_block(tag, attributes)
        elif tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._end_text()
        elif (
            tag not in _IGNORED_TAGS
            and not attributes.endswith((" /", '"/', "'/"))
            and attributes != "/"
        ):
            if tag in _NON_TEXT_TAGS or (
                _ATTRIBUTE_PREFILTER.search(attributes)
                and any(_parse_attributes(attributes)[1:])
            ):
                self._muted_tag, self._muted_depth, self._muted_blocks = tag, 1, 0
            elif tag == "a":
                self._in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        if self._muted_depth:
            self._muted_depth -= tag == self._muted_tag
            self._muted_blocks -= tag in _BLOCK_TAGS
            if self._muted_blocks >= 0:
                return
            self._muted_depth = 0
        if tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self._end_text()
            self._close(HEADING_TAGS if tag in HEADING_TAGS else (tag,), ())
            self._in_link = False

    def finish(self) -> Node:
        self._end_text()
        self._close_to(1)
        return self._open[0]

    def _start_block(self, tag: str, attributes: str) -> None:
        self._end_text()
        if self._open[-1].tag == "p" or (
            self._open[-1].tag in HEADING_TAGS and tag in PROSE_TAGS
        ):
            self._close_to(len(self._open) - 1)
        if tag in _IMPLICIT_CLOSE_RULES:
            self._close(_IMPLICIT_CLOSE_RULES[tag], _SCOPE_TAGS)
        if len(self._open) == _MAX_NESTING_DEPTH:
            self._close_to(_MAX_NESTING_DEPTH - 1)
        name, is_boilerplate, is_hidden = _parse_attributes(attributes)
        node = Node(
            tag,
            f"{tag}.{name}" if name else tag,
            is_boilerplate or is_hidden or tag in _BOILERPLATE_TAGS,
        )
        self._open[-1].parts.append(node)
        self._open.append(node)

    def _end_text(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self._open[-1].parts.append(
                    Node(TEXT, TEXT, False, text, self._link_chars)
                )
                self._open[-1].chars += len(text)
            self._texts, self._link_chars = [], 0

    def _close(self, tags: Container[str], scopes: Container[str]) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                self._close_to(depth)
                return
            if self._open[depth].tag in scopes:
                return

    def _close_to(self, depth: int) -> None:
        while len(self._open) > depth:
            node, parent = self._open.pop(), self._open[-1]
            parent.chars += node.chars
            parent.has_headline |= node.has_headline
            if node.label in LAYOUT_TAGS and node.parts:
                # Distinguish layout elements that have no class, id or role by their first child.
                first_child = node.parts[0]
                node.label += (
                    ":a"
                    if 2 * first_child.link_chars > first_child.chars
                    else f":{first_child.tag}"
                )
