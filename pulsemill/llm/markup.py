"""Parse raw, possibly malformed HTML into a well-formed tree of block elements and text.

Inline elements are merged into the surrounding text. A single ``<br>`` becomes a space, and two in
a row end a text block. Scripts, styles, comments, form controls and media fallback text are dropped.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cache, lru_cache
from typing import NamedTuple

# Standard HTML element names, grouped by how the parser handles them.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav".split()
)
_CONTAINER_TAGS = frozenset(
    "article center details div hgroup main section table tbody td tfoot th thead tr".split()
)
_BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_SKIPPED_TAGS = _RAW_TEXT_TAGS | frozenset(
    "audio canvas datalist object select svg template video".split()
)
_CONTROL_TAGS = frozenset("button label".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Maps a start tag to the open elements that it implicitly closes.
_CLOSED_BY = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in classes, ids and ARIA roles that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog footer header
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies search share sharing sidebar social sponsor sponsored
    subscribe toolbar widget""".split()
)
# A class with one of these prefixes describes an element's contents or topic rather than its role.
_QUALIFIERS = frozenset("category has no tag with without".split())

MAX_DEPTH = 60

_TOKEN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(/?)([A-Za-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
        |[!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class Text(NamedTuple):
    """A text block, with its index in the page and the number of its characters inside links."""

    position: int
    content: str
    link_chars: int


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element and its children.

    ``label`` is the tag plus its first class or id. It has the suffix ``!`` for boilerplate, or
    ``@`` for an element that is marked up as the main content.
    """

    tag: str
    label: str
    children: list["Element | Text"] = field(default_factory=list)


def parse_page(page: str) -> Element:
    """Parse a page into a block tree, decoding character references and collapsing whitespace."""
    builder = _BlockTreeBuilder()
    position = 0
    unclosed_tags = set()
    while token := _TOKEN.search(page, position):
        if token.start() > position:
            builder.text(page[position : token.start()])
        position, (closing_slash, tag, attributes) = token.end(), token.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing_slash:
            builder.end(tag)
        elif tag not in _SKIPPED_TAGS:
            builder.start(tag, attributes)
        elif not attributes.endswith("/") and tag not in unclosed_tags:
            if end := _find_element_end(tag, page, position):
                position = end
            else:
                unclosed_tags.add(tag)
    builder.text(page[position:])
    return builder.finish()


def _find_element_end(tag: str, page: str, position: int) -> int | None:
    """Return the end offset of the skipped element that is open at ``position``.

    Raw text elements cannot nest and, if unclosed, extend to the end of the page. Any other
    unclosed element returns None, so that the content after it is not skipped as well.
    """
    depth = 1
    for match in _compile_tag_pattern(tag).finditer(page, position):
        depth += -1 if match[1] else not match[0].endswith("/")
        if not depth:
            return match.start()
    return len(page) if tag in _RAW_TEXT_TAGS else None


@cache
def _compile_tag_pattern(tag: str) -> re.Pattern:
    slash = "/" if tag in _RAW_TEXT_TAGS else "/?"
    return re.compile(rf"<({slash}){tag}(?=[\s/>])[^>]*+", re.IGNORECASE)


@lru_cache(maxsize=4096)
def _build_label(tag: str, attributes: str) -> str:
    attr_values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        attr_values.get(name, "") for name in ("class", "id", "role")
    ).split()
    name_parts = [
        words
        for name in names
        if (words := [w.lower() for w in _NAME_PARTS.findall(name)])
    ]
    label = f"{tag}.{'-'.join(name_parts[0])}" if name_parts else tag
    if (
        tag in _BOILERPLATE_TAGS
        or "hidden" in attr_values
        or _HIDING_STYLE.search(attr_values.get("style", ""))
        or any(
            words[0] not in _QUALIFIERS and _BOILERPLATE_WORDS & {*words}
            for words in name_parts
        )
    ):
        return f"{label}!"
    is_main = (
        attr_values.get("role") == "main"
        or attr_values.get("itemprop") == "articleBody"
    )
    return f"{label}@" if is_main or tag in ("article", "main") else label


class _BlockTreeBuilder:
    """Builds the block tree from the tokens of one page."""

    def __init__(self) -> None:
        self._open = [Element("page", "page")]
        self._depths: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._blocks = self._link_chars = 0
        # The block containing the open link, if any. An unclosed link ends when this block closes.
        self._linking: Element | None = None
        self._after_break = False
        self._muted: list[str] = []

    def text(self, raw: str) -> None:
        if not self._muted:
            if "&" in raw:
                raw = html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", raw))
            self._pieces.append(raw)
            self._link_chars += len(raw.strip()) if self._linking else 0
            self._after_break = self._after_break and raw.isspace()

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._start_block(tag, _build_label(tag, attributes))
        elif tag == "hr" or (tag == "br" and self._after_break):
            self._end_text()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag == "a":
            self._linking = self._open[-1] if "href" in attributes.lower() else None
        elif (
            tag in _CONTROL_TAGS
            or tag in self._muted[-1:]
            or self._is_furniture(tag, attributes)
        ):
            self._muted.append(tag)

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_text()
            if self._depths[tag]:
                while self._close() != tag:
                    pass
        elif tag == "a":
            self._linking = None
        elif tag in self._muted[-1:]:
            self._muted.pop()

    def finish(self) -> Element:
        self._end_text()
        return self._open[0]

    def _is_furniture(self, tag: str, attributes: str) -> bool:
        """Return whether an inline element is boilerplate.

        Always False inside ``<pre>``, where classes such as ``comment`` are syntax highlighting.
        """
        if tag in _VOID_TAGS or tag in ("html", "body") or self._depths["pre"]:
            return False
        return _build_label(tag, attributes).endswith("!")

    def _start_block(self, tag: str, label: str) -> None:
        self._end_text()
        while self._open[-1].tag == "p" or self._open[-1].tag in _CLOSED_BY.get(
            tag, ()
        ):
            self._close()
        parent = self._headline_parent() if tag == "h1" else self._open[-1]
        if len(self._open) <= MAX_DEPTH:
            element = Element(tag, label)
            parent.children.append(element)
        else:
            # Elements beyond MAX_DEPTH still split text blocks, but are flattened into their parent.
            element = Element(
                tag, label, [] if label.endswith("!") else parent.children
            )
        self._open.append(element)
        self._depths[tag] += 1

    def _headline_parent(self) -> Element:
        """Return the parent element for an ``<h1>``.

        The headline is hoisted to its enclosing article unless it is inside non-header boilerplate.
        """
        ancestors = self._open[-MAX_DEPTH:]
        articles = [element for element in ancestors if element.tag == "article"]
        boilerplate_labels = (
            element.label for element in ancestors if element.label.endswith("!")
        )
        should_hoist = articles and all(
            "header" in label for label in boilerplate_labels
        )
        return articles[-1] if should_hoist else ancestors[-1]

    def _close(self) -> str:
        element = self._open.pop()
        self._depths[element.tag] -= 1
        if element is self._linking:
            self._linking = None
        return element.tag

    def _end_text(self) -> None:
        if self._pieces and (content := " ".join("".join(self._pieces).split())):
            block = Text(self._blocks, content, min(self._link_chars, len(content)))
            self._open[-1].children.append(block)
            self._blocks += 1
        self._pieces, self._link_chars, self._muted = [], 0, []
