"""Extract the article text from a page that has been matched against its site's wrapper.

The article is located at the position with the most non-template prose across the site's pages, so a short
article is not outweighed by a long comment or notice. Within that region, template text, link lists
and elements that the markup identifies as boilerplate are removed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile

from areapulse.llm.markup import HEADING_TAGS, TEXT, Node
from areapulse.llm.wrappers import Position, match_node

# Score multiplier for prose inside <main> or <article>, unless the element is an item in a teaser list.
_SEMANTIC_MARKUP_WEIGHT = 50

# Score multiplier for prose in a container that starts with the headline.
_HEADLINE_WEIGHT = 3


@dataclass(slots=True)
class _Place:
    """A page node matched to its wrapper position. Its text nodes span the index range ``[first, end)``."""

    node: Node
    position: Position
    parent: "_Place | None"
    first: int
    end: int = 0

    def with_ancestors(self) -> Iterator["_Place"]:
        current = self
        while current:
            yield current
            current = current.parent


def extract_article_text(page: Node, wrapper: Position) -> str:
    """Return the text blocks of the page's article, one per line."""
    text_blocks: list[_Place] = []
    candidates: list[tuple[float, _Place]] = []

    def visit(current: _Place, in_article: bool, weight: int) -> None:
        node = current.node
        if node.tag == TEXT:
            text_blocks.append(current)
            return
        in_article |= node.tag == "article"
        if node.tag in ("article", "main") and (
            node.has_headline or not current.parent.position.repeats(node.tag)
        ):
            weight = _SEMANTIC_MARKUP_WEIGHT
        for position, child in match_node(current.position, node):
            if not _is_boilerplate(child, page, in_article):
                visit(
                    _Place(child, position, current, len(text_blocks)),
                    in_article,
                    weight,
                )
        current.end = len(text_blocks)
        if not (current.parent and current.parent.position.has_paragraph(node)):
            starts_with_headline = len(node.parts) > 1 and node.parts[0].tag == "h1"
            weight *= _HEADLINE_WEIGHT if starts_with_headline else 1
            candidates.append(
                (
                    weight * current.position.prose_chars / current.position.matches,
                    current,
                )
            )

    visit(_Place(page, wrapper, None, 0), False, 1)
    top_candidate = max(candidates, key=lambda scored: scored[0])[1]
    region = _find_content_region(top_candidate)
    excluded_indices = _find_trailing_lists(top_candidate, [c for _, c in candidates])
    body_blocks = [
        text_blocks[i]
        for i in range(region.first, region.end)
        if i not in excluded_indices
    ]
    blocks = [*_find_lead_blocks(text_blocks[: region.first], region), *body_blocks]
    return "\n".join(
        block.node.text for block in _remove_template_blocks(blocks, wrapper.matches)
    )


def _is_boilerplate(node: Node, page: Node, in_article: bool) -> bool:
    """Return whether a node is boilerplate, treating nested articles without a headline as comments.

    A node with the headline is kept if it is the article's header or contains most of the page,
    unless it is an <aside>, <footer> or <nav>.
    """
    if node.has_headline and (
        node.tag == "header" and in_article or 2 * node.chars > page.chars
    ):
        return node.tag in ("aside", "footer", "nav")
    return node.is_furniture or (
        in_article and node.tag == "article" and not node.has_headline
    )


def _find_content_region(top_candidate: _Place) -> _Place:
    """Return the top candidate's enclosing <article>, falling back to the candidate or, if it repeats, its parent."""
    for ancestor in top_candidate.with_ancestors():
        if ancestor.node.tag == "article":
            return ancestor
    if not top_candidate.parent or top_candidate.node.has_headline:
        return top_candidate
    sections = [
        child
        for child in top_candidate.parent.node.parts
        if child.tag == top_candidate.node.tag == "section"
    ]
    return (
        top_candidate.parent
        if len(sections) > 1
        or top_candidate.position.matches > top_candidate.parent.position.matches
        else top_candidate
    )


def _find_trailing_lists(top_candidate: _Place, candidates: list[_Place]) -> set[int]:
    """Return the text indices of record lists (e.g. comments, teasers) after the top candidate's last paragraph."""
    trailing_nodes = set(
        takewhile(
            lambda child: not top_candidate.position.has_paragraph(child),
            reversed(top_candidate.node.parts),
        )
    )
    record_lists = (
        c for c in candidates if c.node in trailing_nodes and c.position.repeats("div")
    )
    return {
        i
        for record_list in record_lists
        for i in range(record_list.first, record_list.end)
    }


def _find_lead_blocks(preceding: list[_Place], region: _Place) -> list[_Place]:
    """If the headline precedes the content region, return it along with the paragraphs in between.

    The headline is the last non-template <h1>, or else the last non-template heading directly under the region's parent.
    """
    if region.node.has_headline or not preceding:
        return []
    preceding = [block for block in preceding if not block.position.is_template()]
    headline_indices = [
        i for i, block in enumerate(preceding) if block.parent.node.tag == "h1"
    ] or [
        i
        for i, block in enumerate(preceding)
        if block.parent.node.tag in HEADING_TAGS
        and block.parent.parent is region.parent
    ]
    lead_blocks = preceding[headline_indices[-1] :] if headline_indices else []
    return [
        block for block in lead_blocks if block.parent.node.tag in ("p", *HEADING_TAGS)
    ]


def _remove_template_blocks(blocks: list[_Place], page_count: int) -> list[_Place]:
    """Remove blocks with high link density and template text shared by most pages, except titles and table headers.

    Template text is kept if nothing else remains, which happens when all pages are duplicates.
    """
    blocks = [
        block
        for block in blocks
        if block.parent.node.label in ("h1", "p")
        or 2 * block.position.link_chars <= block.position.chars
    ]
    template_flags = [
        block.position.is_template(max(3, page_count / 2)) for block in blocks
    ]
    if all(template_flags):
        return blocks
    flagged_blocks = zip(blocks, template_flags, strict=True)
    return [
        block
        for block, is_template in flagged_blocks
        if not is_template or block.parent.node.tag in ("h1", "th")
    ]
