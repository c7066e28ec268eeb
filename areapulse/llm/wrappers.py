"""Wrapper induction: infer a union-free regular expression that describes the pages of a site.

Based on Crescenzi, Mecca and Merialdo, "RoadRunner: towards automatic data extraction from large web
sites" (VLDB 2001). A wrapper starts as the token stream of one page and is aligned with further
pages or wrappers, one at a time. Every mismatch generalises it:

- if texts differ, the constant becomes a *slot*;
- if a tag recurs, the sequence since its last occurrence becomes a *repeated* group;
- anything present on only one side becomes *optional*.

Each position also tracks how much text it has matched, which later separates the article from boilerplate.

Page-specific element names, such as heading anchors, would make a wrapper grow with the site. When a
large wrapper has many of them, they are pooled into one *wildcard* per tag, which preserves their
counts for the parent element. Per-name statistics are recomputed when the name's only page is read.
"""

import json
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain

from areapulse.llm.markup import LAYOUT_TAGS, PROSE_TAGS, TEXT, Node

# Wrapper size that first triggers name pooling, which reruns whenever the size doubles. This is not a size limit.
_POOLING_THRESHOLD = 2000

# With this many same-tag siblings whose names matched only once, the names count as page-specific rather than layout.
_SIBLING_THRESHOLD = 100

# Up to this many anonymous sibling containers on the first page are treated as layout; more are treated as a list.
_MAX_LAYOUT_CONTAINERS = 8


@dataclass
class Position:
    """A wrapper node: an element with child ``groups``, or text that is either a ``constant`` (stored as a checksum) or a slot."""

    tag: str
    label: str
    matches: int = 0
    chars: int = 0
    link_chars: int = 0
    constant: int | None = None
    groups: list["Group"] = field(default_factory=list)

    @property
    def parts(self) -> Iterator["Position"]:
        """Yield child positions as a token stream. An empty placeholder follows each repeated group so merges preserve repetition."""
        for group in self.groups:
            yield from group.members.values()
            if group.is_repeated:
                first = next(iter(group.members.values()))
                yield Position(first.tag, first.label)

    def is_template(self, min_matches: float = 2) -> bool:
        return self.constant is not None and self.matches >= min_matches

    @cached_property
    def prose_chars(self) -> float:
        """Number of non-link characters matched by this position and its paragraphs, with template text down-weighted."""
        if self.tag == TEXT:
            return (self.chars - self.link_chars) * (0.05 if self.is_template() else 1)
        return sum(
            child.prose_chars for child in self.parts if self.has_paragraph(child)
        )

    def repeats(self, tag: str) -> bool:
        """Return whether this position averages more than one child with the given tag per match."""
        return self._matches_by_tag[tag] > self.matches

    @cached_property
    def _matches_by_tag(self) -> Counter:
        counts = Counter()
        for child in self.parts:
            counts[child.tag] += child.matches
        return counts

    def has_paragraph(self, child: "Node | Position") -> bool:
        """Return whether the child is part of this position's prose rather than a separate container."""
        return (
            child.tag in PROSE_TAGS
            or child.tag == TEXT
            or child.label in self._paragraph_boxes
        )

    @cached_property
    def _paragraph_boxes(self) -> set[str]:
        """Labels of divs that act as paragraphs: repeated, text-only and of comparable length."""
        divs = [
            div
            for div in self.parts
            if div.tag == "div"
            and {child.tag for child in div.parts} in ({TEXT}, {"p"})
        ]
        min_chars = (
            max((div.prose_chars / div.matches for div in divs), default=0) / 4
            if self.matches >= 3
            else 0
        )
        counts = Counter()
        for div in divs:
            counts[div.label] += div.matches * (
                div.prose_chars >= min_chars * div.matches
            )
        return {label for label, count in counts.items() if count > self.matches} - {
            _wildcard_label("div")
        }

    def __str__(self) -> str:
        if self.tag == TEXT:
            return "#slot" if self.constant is None else "#constant"
        return f"<{self.label}>{''.join(map(str, self.groups))}</{self.tag}>"


@dataclass
class Group:
    """A single position, or several with distinct labels that repeat together and are each optional per repetition."""

    members: dict[str, Position]
    is_optional: bool = False
    is_repeated: bool = False

    def __str__(self) -> str:
        body = "".join(
            f"({member})?" if len(self.members) > 1 else str(member)
            for member in self.members.values()
        )
        quantifier = ("", "?", "+", "*")[self.is_optional + 2 * self.is_repeated]
        return f"({body}){quantifier}" if quantifier else body


class Wrapper:
    """An expression tree, starting at ``root``, that generalises all samples seen so far."""

    def __init__(self, sample: Node | Position):
        self.root = Position(sample.tag, sample.label)
        self._size = 1
        self._pooling_size = _POOLING_THRESHOLD
        self.generalise(sample)

    def generalise(self, sample: Node | Position) -> None:
        """Merge a page, or the root of another wrapper, into this wrapper."""
        self._merge(self.root, sample)
        if self._size >= self._pooling_size:
            self._size = self._pool_names(self.root)
            self._pooling_size = max(_POOLING_THRESHOLD, 2 * self._size)

    def _merge(self, position: Position, sample: Node | Position) -> None:
        if isinstance(sample, Position):
            matches = sample.matches
            constant = sample.constant
        else:
            matches = 1
            constant = zlib.crc32(sample.text.encode()) if sample.text else None
        if not matches:
            return
        if position.tag == TEXT:
            position.constant = (
                constant
                if not position.matches or constant == position.constant
                else None
            )
            position.chars += sample.chars
            position.link_chars += sample.link_chars
        else:
            self._align(position, sample)
        position.matches += matches

    def _align(self, position: Position, sample: Node | Position) -> None:
        groups = position.groups
        cursor = -1
        is_first = not position.matches
        for child in sample.parts:
            match_index = _find_group(groups, cursor, child.label)
            is_layout = (
                is_first
                and _is_anonymous_container(child.label)
                and len(groups) < _MAX_LAYOUT_CONTAINERS
            )
            if match_index is None or (
                is_layout
                and getattr(child, "matches", 1)
                and not groups[match_index].is_repeated
            ):
                match_index, self._size = cursor + 1, self._size + 1
                groups.insert(
                    match_index,
                    Group(
                        {child.label: Position(child.tag, child.label)},
                        is_optional=not is_first,
                    ),
                )
            elif match_index > cursor:
                for skipped in groups[cursor + 1 : match_index]:
                    skipped.is_optional = True
            elif match_index < cursor or not groups[cursor].is_repeated:
                match_index = next(
                    index
                    for index, group in enumerate(groups)
                    if child.label in group.members
                )
                groups[match_index : cursor + 1] = [
                    self._fold(groups[match_index : cursor + 1])
                ]
            cursor = match_index
            self._merge(groups[cursor].members[child.label], child)
        for skipped in groups[cursor + 1 :]:
            skipped.is_optional = True
        if isinstance(sample, Position):
            optional_labels = {
                label
                for group in sample.groups
                if group.is_optional
                for label in group.members
            }
            for group in groups:
                group.is_optional |= not optional_labels.isdisjoint(group.members)

    def _fold(self, groups: list[Group]) -> Group:
        merged = Group({}, all(group.is_optional for group in groups), is_repeated=True)
        for member in (member for group in groups for member in group.members.values()):
            if merged.members.setdefault(member.label, member) is not member:
                self._merge(merged.members[member.label], member)
        return merged

    def _pool_names(self, position: Position) -> int:
        """Recursively pool large sets of singleton names into wildcards and return the number of remaining positions."""
        singleton_counts = Counter(
            child.tag for child in position.parts if _is_singleton(child)
        )
        for tag, count in singleton_counts.items():
            if count >= _SIBLING_THRESHOLD and position.matches > 1:
                self._pool_tag(position, tag)
        return 1 + sum(
            self._pool_names(member)
            for group in position.groups
            for member in group.members.values()
        )

    def _pool_tag(self, position: Position, tag: str) -> None:
        label = _wildcard_label(tag)
        wildcard_group = next(
            (group for group in position.groups if label in group.members), None
        )
        for group in position.groups:
            for member in [
                child
                for child in group.members.values()
                if child.tag == tag and _is_singleton(child)
            ]:
                wildcard_group = wildcard_group or group
                self._merge(
                    wildcard_group.members.setdefault(label, Position(tag, label)),
                    group.members.pop(member.label),
                )
        wildcard_group.is_optional = wildcard_group.is_repeated = True
        position.groups = [group for group in position.groups if group.members]


def match_node(position: Position, node: Node) -> Iterator[tuple[Position, Node]]:
    """Pair each child of the node with its matching position. An unmatched child gets its own wrapper."""
    cursor = -1
    for child in node.parts:
        if (match_index := _find_group(position.groups, cursor, child.label)) is None:
            yield Wrapper(child).root, child
        else:
            cursor = match_index
            yield position.groups[cursor].members[child.label], child


def to_json(root: Position) -> str:
    def to_list(node: Position) -> list:
        groups = [
            [
                list(map(to_list, group.members.values())),
                group.is_optional,
                group.is_repeated,
            ]
            for group in node.groups
        ]
        return [
            node.tag,
            node.label,
            node.matches,
            node.chars,
            node.link_chars,
            node.constant,
            groups,
        ]

    return json.dumps(to_list(root), separators=(",", ":"))


def from_json(text: str) -> Position:
    def from_list(values: list) -> Position:
        groups = [
            Group({member.label: member for member in map(from_list, members)}, *flags)
            for members, *flags in values[-1]
        ]
        return Position(*values[:-1], groups)

    return from_list(json.loads(text))


def _wildcard_label(tag: str) -> str:
    """Return a label that cannot collide with a real one, since element names contain no spaces."""
    return f"{tag} *"


def _is_singleton(position: Position) -> bool:
    return position.matches == 1 and position.label.startswith(f"{position.tag}.")


def _is_anonymous_container(label: str) -> bool:
    return label.partition(":")[0] in LAYOUT_TAGS and not label.startswith("section")


def _find_group(groups: list[Group], cursor: int, label: str) -> int | None:
    """Find the index of a group with ``label``, trying the one at ``cursor`` if it repeats, then forwards, then backwards."""
    if cursor >= 0 and groups[cursor].is_repeated and label in groups[cursor].members:
        return cursor
    for index in chain(range(cursor + 1, len(groups)), range(cursor, -1, -1)):
        if label in groups[index].members:
            return index
    return None
