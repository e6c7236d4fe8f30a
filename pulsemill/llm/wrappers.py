"""Wrapper induction with union-free regular expressions (Crescenzi, Mecca and Merialdo, 2001).

A wrapper is initialised from one page's tags and aligned with each subsequent page. Text mismatches
become slots, repeated tags become repeated groups, and unmatched tags become optional. Two wrappers
are aligned in the same way, so a site's pages can be merged across any number of tasks.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher

from xxhash import xxh32_intdigest

from pulsemill.llm.markup import Element, Text

SLOT = "#text"

# Maximum length of a tag sequence that can be detected as repeating.
_MAX_PERIOD = 4

# No optional nodes are added to a wrapper beyond this size. Page content that the wrapper does not
# cover is then classified using only that page.
MAX_PARTS = 2000


@dataclass(slots=True, eq=False)
class Pattern:
    """A wrapper node: a text slot, an element with child ``items``, or a parenthesised group.

    ``pages`` counts the pages containing the node, and ``times`` counts its total occurrences. A
    slot also tracks its text lengths and, if the text is identical on all pages, its hash in
    ``constant``. Only single-page patterns retain the original ``texts``.
    """

    label: str
    items: list[Pattern]
    repeated: bool = False
    optional: bool = False
    pages: int = 1
    times: int = 1
    chars: int = 0
    link_chars: int = 0
    constant: int | None = None
    texts: list[Text] = field(default_factory=list)

    @classmethod
    def of(cls, node: Element | Text) -> Pattern:
        """Build the pattern for a single page, collapsing adjacent repeats."""
        if isinstance(node, Text):
            slot = cls(
                SLOT,
                [],
                chars=len(node.content),
                link_chars=node.link_chars,
                texts=[node],
            )
            slot.constant = xxh32_intdigest(node.content.encode())
            return slot
        items = [
            item
            for item in map(cls.of, node.children)
            if item.items or item.label == SLOT
        ]
        label = node.label
        if label in ("div", "section", "td", "tr") and items:
            # Distinguish unnamed containers by their first child.
            is_link = 2 * items[0].link_chars > items[0].chars
            label = f"{label}.[{'a' if is_link else items[0].label}]"
        return cls(label, _collapse_repeats(items))

    @property
    def kind(self) -> str:
        """The label without the element name."""
        tag, separator, _ = self.label.partition(".")
        return tag + self.label[-1] if separator and self.label[-1] in "!@" else tag

    def walk(self) -> Iterator[Pattern]:
        """Yield this pattern and all its descendants."""
        stack = [self]
        while stack:
            yield (pattern := stack.pop())
            stack += pattern.items

    def generalise(self, other: Pattern) -> None:
        """Merge ``other`` into this wrapper. ``other`` is mutated and must not be reused."""
        for pattern in other.walk():
            pattern.texts = []
        _PatternMerger(MAX_PARTS - sum(1 for _ in self.walk()), same_page=False).merge(
            self, other
        )

    def __str__(self) -> str:
        inner = "".join(map(str, self.items))
        if self.label == SLOT:
            inner = SLOT if self.constant is None else "#constant"
        elif not _is_group(self):
            inner = f"<{self.label}>{inner}</>"
        quantifier = ("", "?", "+", "*")[2 * self.repeated + self.optional]
        return f"({inner}){quantifier}" if quantifier else inner

    def to_json(self) -> str:
        """Serialise the wrapper to JSON for storage in a table."""
        return json.dumps(self, default=_stored_fields, separators=(",", ":"))

    @classmethod
    def from_json(cls, json_str: str) -> Pattern:
        """Deserialise a wrapper produced by :meth:`to_json`."""

        def build(label: str, items: list, *rest) -> Pattern:
            return cls(label, [build(*item) for item in items], *rest)

        return build(*json.loads(json_str))


AlignedPairs = Iterator[tuple[Pattern | None, Pattern | None]]


def empty_wrapper() -> Pattern:
    """Return a wrapper that covers no pages."""
    return Pattern("page", [], pages=0, times=0)


def _stored_fields(pattern: Pattern) -> list:
    return [getattr(pattern, name) for name in Pattern.__slots__ if name != "texts"]


def _is_group(pattern: Pattern) -> bool:
    return pattern.label.startswith("(")


def _labels(items: list[Pattern]) -> list[str]:
    return [item.label for item in items]


def _make_group(items: list[Pattern]) -> Pattern:
    first = items[0]
    return Pattern(
        f"({' '.join(_labels(items))})", items, pages=first.pages, times=first.times
    )


def _collapse_repeats(items: list[Pattern]) -> list[Pattern]:
    """Collapse each tandem repeat, such as ``p p`` or ``dt dd dt dd``, into one repeated item."""
    for period in range(1, min(_MAX_PERIOD, len(items) // 2) + 1):
        labels, collapsed, pos = _labels(items), [], 0
        while pos < len(items):
            body, end = labels[pos : pos + period], pos + period
            while labels[end : end + period] == body:
                end += period
            if end == pos + period:
                collapsed.append(items[pos])
                pos += 1
                continue
            runs = (items[start : start + period] for start in range(pos, end, period))
            first, *others = (
                run[0] if period == 1 else _make_group(run) for run in runs
            )
            for other in others:
                _PatternMerger(None, same_page=True).merge(first, other)
            first.repeated, pos = True, end
            collapsed.append(first)
        items = collapsed
    return items


def align(left: list[Pattern], right: list[Pattern]) -> AlignedPairs:
    """Align two sequences by label, falling back to kind. Unmatched items are paired with None."""
    if _labels(left) == _labels(right):
        return zip(left, right, strict=True)
    return _align_by_keys(
        _apply_known_groups(right, left),
        _apply_known_groups(left, right),
        ["label", "kind"],
    )


def _align_by_keys(
    left: list[Pattern], right: list[Pattern], key_attrs: list[str]
) -> AlignedPairs:
    if not (left and right and key_attrs):
        yield from ((item, None) for item in left)
        yield from ((None, item) for item in right)
        return
    keys = ([getattr(item, key_attrs[0]) for item in side] for side in (left, right))
    for opcode, left_start, left_end, right_start, right_end in SequenceMatcher(
        None, *keys
    ).get_opcodes():
        left_block = left[left_start:left_end]
        right_block = right[right_start:right_end]
        if opcode == "equal":
            yield from zip(left_block, right_block, strict=True)
        else:
            yield from _align_by_keys(left_block, right_block, key_attrs[1:])


def _apply_known_groups(
    reference: list[Pattern], items: list[Pattern]
) -> list[Pattern]:
    """Group runs of ``items`` that match a group in ``reference``, so the two can be aligned."""
    bodies = sorted(
        {tuple(_labels(item.items)) for item in reference if _is_group(item)}
    )
    labels, grouped, pos = tuple(_labels(items)), [], 0
    while pos < len(items):
        size = next(
            (len(body) for body in bodies if labels[pos : pos + len(body)] == body), 0
        )
        grouped.append(_make_group(items[pos : pos + size]) if size else items[pos])
        pos += size or 1
    return grouped


@dataclass(slots=True)
class _PatternMerger:
    """Merges two patterns, resolving mismatches. ``room`` caps the number of new nodes, if set."""

    room: int | None
    same_page: bool

    def merge(self, target: Pattern, source: Pattern) -> None:
        items = []
        for left, right in align(target.items, source.items):
            if left and right:
                self.merge(left, right)
            elif right and not self._admit(right):
                continue
            elif target.times:
                (left or right).optional = True
            items.append(left or right)
        target.items = items
        target.repeated |= source.repeated
        target.optional |= source.optional
        target.pages += 0 if self.same_page else source.pages
        target.times += source.times
        target.chars += source.chars
        target.link_chars += source.link_chars
        target.texts += source.texts
        if self.same_page and target.label == SLOT:
            target.constant = xxh32_intdigest(
                source.constant.to_bytes(4), target.constant
            )
        elif target.constant != source.constant:
            target.constant = None

    def _admit(self, item: Pattern) -> bool:
        if self.room is None:
            return True
        size = sum(1 for _ in item.walk())
        fits = size <= self.room
        self.room -= size * fits
        return fits
