"""Article extraction by aligning a page's nodes with the wrapper learned for its site."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import zip_longest

from pulsemill.llm.markup import HEADING_TAGS, PROSE_TAGS, Text, parse_page
from pulsemill.llm.wrappers import SLOT, Pattern, align

# Constant text counts as template if it appears on at least this many pages and on half the site.
MIN_TEMPLATE_PAGES = 3
# Minimum link density for a slot to be classified as a menu.
MENU_LINK_SHARE = 0.8
# Minimum fraction of its parent's weight that a container needs to be selected as the article.
ARTICLE_SHARE = 0.6
# Weight multiplier for a container that includes the page's headline.
HEADLINE_BONUS = 3
# A container with the headline and this much variable text is not boilerplate, whatever its label.
MIN_ARTICLE_CHARS = 500


def extract_article_text(page: str, wrapper: Pattern) -> str:
    """Return the text blocks of a page's article in document order, joined by two newlines."""
    nodes = _MatchedNode(Pattern.of(parse_page(page)), wrapper, wrapper.pages).article()
    # If all pages are duplicates of one article, the article itself is classified as template text.
    include_template = sum(node.template - node.varying for node in nodes) > 0
    return "\n\n".join(
        text.content for text in sorted(_iter_text_blocks(nodes, include_template))
    )


def _iter_text_blocks(
    nodes: list[_MatchedNode], include_template: bool
) -> Iterator[Text]:
    """Yield the text blocks in ``nodes``, keeping constant subheadings above variable text."""
    for node, next_node in zip_longest(nodes, nodes[1:]):
        precedes_content = bool(
            next_node and next_node.varying and not next_node.has_title
        )
        keep_template = include_template or (
            precedes_content and node.tag in HEADING_TAGS and not node.has_title
        )
        if node.varying or (keep_template and node.template):
            yield from node.own.texts
            yield from _iter_text_blocks(node.children, keep_template)


class _MatchedNode:
    """A page node aligned with the ``site_pattern`` learned from the site's other pages.

    ``varying`` and ``template`` count the node's non-link code points on a typical page. ``weight``
    is like ``varying``, but counts repeated containers, such as reader comments, only once.
    """

    def __init__(
        self,
        page_pattern: Pattern,
        site_pattern: Pattern | None,
        num_site_pages: int,
        parent_tag: str = "",
    ) -> None:
        self.own = page_pattern
        self.tag = page_pattern.kind.rstrip("!@")
        self.is_declared = page_pattern.label.endswith("@")
        pairs = align(site_pattern.items if site_pattern else [], page_pattern.items)
        children = [
            _MatchedNode(page_item, site_item, num_site_pages, self.tag)
            for site_item, page_item in pairs
            if page_item
        ]
        self.has_title = self.tag == "h1" or any(child.has_title for child in children)
        self.holds_article = any(
            child.holds_article
            or child.tag == "main"
            or (child.is_declared and child.has_title)
            for child in children
        ) or (
            self.has_title
            and sum(child.varying for child in children) >= MIN_ARTICLE_CHARS
        )
        if page_pattern.label.endswith("!") and not self.holds_article:
            children, self.has_title = [], False
        self.children = children
        self.varying = sum(child.varying for child in children)
        self.template = sum(child.template for child in children)

        stats = site_pattern if site_pattern and site_pattern.pages else page_pattern
        is_menu = (
            parent_tag not in HEADING_TAGS
            and stats.link_chars >= MENU_LINK_SHARE * stats.chars
        )
        if page_pattern.label == SLOT and not is_menu:
            avg_chars = max(stats.chars - stats.link_chars, 1) / stats.pages
            if stats.constant is not None and stats.pages >= max(
                MIN_TEMPLATE_PAGES, num_site_pages / 2
            ):
                self.template = avg_chars
            else:
                self.varying = avg_chars

        is_group = page_pattern.label.startswith("(")
        self.is_prose = (
            self.tag in PROSE_TAGS
            or self.tag == SLOT
            or (is_group and children[0].is_prose)
        )
        if self.is_prose or [child.tag for child in children] == [SLOT]:
            self.weight = self.varying
        else:
            self.weight = sum(child.weight for child in children)
            self.weight *= stats.pages / stats.times if stats.repeated else 1

    def article(self) -> list[_MatchedNode]:
        """Return the article nodes from explicit markup, or else the range with the most text."""
        if self.tag == "article":
            return [self]
        best_declared = max(
            self._declared(), key=lambda node: node._merit + node.template, default=None
        )
        min_chars = (1 - ARTICLE_SHARE) * self.varying
        if best_declared and (
            best_declared.has_title
            or best_declared.varying + best_declared.template > min_chars
        ):
            return best_declared.article()
        min_score = ARTICLE_SHARE * sum(child._merit for child in self.children)
        if not min_score:
            return [self]
        best_child = max(self.children, key=lambda child: child._merit)
        content_nodes = [
            child
            for child in self.children
            if child is best_child or (child.is_prose and child.varying)
        ]
        if sum(node._merit for node in content_nodes) < min_score:
            return [self]
        while (
            content_nodes[-1].tag in HEADING_TAGS
            and content_nodes[-1] is not best_child
        ):
            content_nodes.pop()
        first = self.children.index(content_nodes[0])
        last = self.children.index(content_nodes[-1])
        inner_nodes = (
            [best_child]
            if best_child.is_prose or best_child.own.repeated
            else best_child.article()
        )
        return [
            *(
                child
                for child in self.children[first : last + 1]
                if child is not best_child
            ),
            *inner_nodes,
        ]

    @property
    def _merit(self) -> float:
        return self.weight * (HEADLINE_BONUS if self.has_title else 1)

    def _declared(self) -> Iterator[_MatchedNode]:
        for child in self.children:
            yield from [child] if child.is_declared else child._declared()
