"""Main content extraction from web pages using composite text density (Sun, Song and Liao 2011).

An element's density is its characters per tag, penalized by its proportion of links. The main
content is located at the element with the highest sum of child densities. The minimum density on
the path from there to the body is the page's threshold, used to include other parts of the article
and to filter out link lists inside it. Density cannot distinguish an article from a long comment or
a legal notice, so elements that the markup identifies as boilerplate are excluded first.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HTML tags, grouped by their role in a page.
_NON_CONTENT_TAGS = set(
    "script style title noscript template svg iframe select textarea button".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_CONTAINER_TAGS = set("body main article section div td center form".split())
_BOILERPLATE_TAGS = set("nav menu header footer aside form dialog".split())
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply share side sidebar social sponsor sponsored subscribe".split()
)
_ATTRIBUTE_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Score multiplier for text under the headline, so that unlabeled comments do not outrank it.
_HEADLINE_FACTOR = 4


def extract(pages: DataFrame) -> DataFrame:
    """Return (page_id, url, text, n_chars) for each row of (page_id, url, html).

    The text is the page's main content, with character references decoded and single spaces between
    words and blocks. It is empty if the html is null or has no main content. Malformed markup and
    deep nesting are tolerated. Rows are processed independently, so duplicate rows and null ids or
    URLs pass through. Other columns are ignored.
    """

    @F.arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_main_text(html.as_py() or "") for html in html_batch), pa.string()
        )

    text_df = pages.select(
        "page_id", "url", extract_text_udf(F.make_valid_utf8("html")).alias("text")
    )
    return text_df.withColumn("n_chars", F.length("text").cast("bigint"))


def extract_main_text(html: str) -> str:
    """Return the main text of one page."""
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    _unmark_wrappers(parser.elements)
    _compute_densities(parser.elements)
    container = _find_main_container(parser.elements[0])
    threshold = min(element.density for element in container.path())
    texts = (
        text
        for part in _iter_article_parts(container, threshold)
        for text in _iter_texts(part, threshold)
    )
    return " ".join("".join(texts).split())


@dataclass(eq=False, repr=False)
class _Element:
    """A DOM node with its text and child elements. Counts not prefixed ``own_`` cover its subtree."""

    tag: str
    parent: "_Element | None" = None
    kind: str = ""
    is_furniture: bool = False
    has_headline: bool = False
    content: list = field(default_factory=list)
    own_chars: int = 0
    own_link_chars: int = 0
    chars_with_furniture: int = 0
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0

    def children(self) -> list["_Element"]:
        return [
            item
            for item in self.content
            if not (isinstance(item, str) or item.is_furniture)
        ]

    def subtree(self) -> list["_Element"]:
        elements = [self]
        for element in elements:
            elements.extend(element.children())
        return elements

    def path(self) -> Iterator["_Element"]:
        element = self
        while element:
            yield element
            element = element.parent


class _PageParser(HTMLParser):
    """Builds the DOM tree rooted at the body. ``elements`` lists parents before their children."""

    def __init__(self) -> None:
        super().__init__()
        self.current = _Element("body")
        self.elements, self.open_blocks, self.open_tags = (
            [self.current],
            [self.current],
            Counter(),
        )
        self.unseen_depth = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "head", "body"):
            return
        if _is_block(tag):
            while tag != "br" and not self.unseen_depth and self._is_ended_by(tag):
                self.handle_endtag(self.open_blocks[-1].tag)
            self.handle_data(" ")
        elif tag == "a" and self.current.tag == "a":
            self._close_current()
        attributes = dict(attrs)
        is_boilerplate = _is_boilerplate(tag, attributes, self.open_tags["article"] > 0)
        element = _Element(
            tag, self.current, attributes.get("class") or "", is_boilerplate
        )
        self.elements.append(element)
        self.current.content.append(element)
        if tag not in _VOID_TAGS:
            self.current = element
            self.open_tags[tag] += 1
            self.unseen_depth += tag in _NON_CONTENT_TAGS
            if _is_block(tag):
                self.open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags[tag]:
            while self.current.tag != tag:
                self._close_current()
            self._close_current()
        if _is_block(tag):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if not self.unseen_depth:
            self.current.content.append(data)
            n_chars = len(data.strip())
            self.current.own_chars += n_chars
            self.current.own_link_chars += n_chars if self.open_tags["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # The base class raises on an unknown "<![keyword". Parse it as a comment, as browsers do.
        return self.parse_bogus_comment(i, report)

    def _is_ended_by(self, tag: str) -> bool:
        block_tag = self.open_blocks[-1].tag
        return block_tag == "p" or tag in _IMPLICITLY_CLOSED_BY.get(block_tag, ())

    def _close_current(self) -> None:
        self.open_tags[self.current.tag] -= 1
        self.unseen_depth -= self.current.tag in _NON_CONTENT_TAGS
        if self.current is self.open_blocks[-1]:
            self.open_blocks.pop()
        self.current = self.current.parent


def _is_block(tag: str) -> bool:
    return tag not in _INLINE_TAGS and tag not in _NON_CONTENT_TAGS


def _is_boilerplate(tag: str, attributes: dict, in_article: bool) -> bool:
    markers = {tag} & _BOILERPLATE_TAGS
    if attributes:
        if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        ):
            return True
        attr_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        )
        markers |= _BOILERPLATE_KEYWORDS.intersection(
            map(str.lower, _ATTRIBUTE_WORD_PATTERN.findall(attr_text))
        )
    # A header inside an article contains the headline, so it is not boilerplate.
    return bool(markers - {"header"} if in_article else markers)


def _unmark_wrappers(elements: list[_Element]) -> None:
    """Clear the boilerplate flag on non-header elements wrapping the headline and most of the text."""
    page_chars = sum(element.own_chars for element in elements)
    for node in reversed(elements[1:]):
        node.chars_with_furniture += node.own_chars
        node.has_headline |= node.tag in ("h1", "main")
        has_most_text = 2 * node.chars_with_furniture > page_chars
        if node.has_headline and has_most_text and node.tag != "header":
            node.is_furniture = False
        node.parent.chars_with_furniture += node.chars_with_furniture
        node.parent.has_headline |= node.has_headline


def _compute_densities(elements: list[_Element]) -> None:
    page_chars = sum(element.own_chars for element in elements)
    link_ratio = max(sum(element.own_link_chars for element in elements), 1) / max(
        page_chars, 1
    )

    def compute_density(
        chars: int, link_chars: int, tags: int, link_tags: int
    ) -> float:
        if not chars:
            return 0.0
        tags = max(tags, 1)
        non_link_chars = max(chars - link_chars, 1)
        base = math.log(
            chars / non_link_chars * link_chars + link_ratio * chars + math.e
        )
        return (
            chars
            / tags
            * math.log(chars / max(link_chars, 1) * tags / max(link_tags, 1), base)
        )

    for node in reversed(elements):
        node.chars += node.own_chars
        node.link_chars += node.own_link_chars
        node.density = compute_density(
            node.chars, node.link_chars, node.tags, node.link_tags
        )
        node.density_sum += compute_density(node.own_chars, node.own_link_chars, 0, 0)
        if node.parent and not node.is_furniture and node.tag not in _NON_CONTENT_TAGS:
            node.parent.chars += node.chars
            node.parent.link_chars += node.link_chars
            node.parent.tags += node.tags + 1
            node.parent.link_tags += node.link_tags + (node.tag == "a")
            node.parent.density_sum += node.density


def _find_main_container(body: _Element) -> _Element:
    """Return the article, or else the container, enclosing the element with the top density score."""
    scope = body
    for tag in ("main", "article"):
        matches = (element for element in scope.subtree() if element.tag == tag)
        largest = max(matches, key=lambda element: element.chars, default=None)
        if largest and 3 * largest.chars >= scope.chars - scope.link_chars:
            scope = largest
    candidates = scope.subtree()
    headline_parents = {element.parent for element in candidates if element.tag == "h1"}

    def score_element(element: _Element) -> float:
        is_near_headline = (
            element in headline_parents or element.parent in headline_parents
        )
        return element.density_sum * (_HEADLINE_FACTOR if is_near_headline else 1)

    path = list(max(candidates, key=score_element).path())
    articles = [element for element in path if element.tag == "article"]
    return (
        articles or [element for element in path if element.tag in _CONTAINER_TAGS]
    )[0]


def _iter_article_parts(container: _Element, threshold: float) -> Iterator[_Element]:
    """Yield the container, sibling headlines, and continuation siblings that meet the threshold."""
    is_self_contained = container.parent is None or container.tag in ("article", "main")
    for sibling in [container] if is_self_contained else container.parent.children():
        same_tag_and_class = (sibling.tag, sibling.kind) == (
            container.tag,
            container.kind,
        )
        is_continuation = sibling.tag == "p" or (
            same_tag_and_class and (container.kind or container.tag == "section")
        )
        if (
            sibling is container
            or sibling.tag == "h1"
            or (is_continuation and sibling.density >= threshold)
        ):
            yield sibling


def _iter_texts(root: _Element, threshold: float) -> Iterator[str]:
    """Yield a subtree's text in document order, skipping boilerplate and low-density link lists."""
    stack = [" ", *reversed(root.content)]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            yield item
            continue
        is_noise = item.is_furniture or (
            _is_link_list(item) and item.density < threshold
        )
        if not is_noise or (item.has_headline and root.tag != "body"):
            stack.extend(reversed(item.content))


def _is_link_list(element: _Element) -> bool:
    is_container = element.tag in ("div", "section", "ul", "ol", "table")
    return (
        is_container
        and element.link_tags > 1
        and 2 * element.link_chars > element.chars
    )
