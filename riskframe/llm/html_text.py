"""Extract the main text of web pages using text-to-tag ratios.

Parser events are aggregated into lines, one per text block, without building a DOM tree. Each
line's text-to-tag ratio is smoothed with a Gaussian kernel, and two-means clustering classifies
the lines as dense or sparse (Weninger, Hsu and Han, "CETR: content extraction via tag ratios",
2010). The selection is then expanded to the element that contains the dense lines, which recovers
the article's headings and short paragraphs.

Ratios alone cannot distinguish a long comment or notice from a paragraph, so text that the markup
identifies as boilerplate gets zero weight.
"""

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from riskframe.llm import arrays
from riskframe.llm.corpus import Corpus

# HTML tags, grouped by how the parser handles them.
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_CONTAINER_TAGS = {"article", "body", "center", "div", "main", "section", "td"}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_OTHER_BLOCK_TAGS = set(
    "address blockquote br caption dd details dl dt fieldset figcaption figure hgroup hr html li "
    "ol p pre summary table tbody tfoot th thead tr ul".split()
)
_BLOCK_TAGS = _HEADING_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS | _OTHER_BLOCK_TAGS
_NON_CONTENT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SIBLING_CLOSED_TAGS = {"a", "dd", "dt", "li", "td", "th"}

# Class, id and role keywords that indicate boilerplate, and modifiers that describe state instead.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer foot "
    "footer header masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
_MODIFIER_KEYWORDS = {"category", "has", "no", "tag", "with", "without"}
_NAME_PARTS = re.compile("[A-Z]?[a-z]+|[A-Z]+")

# Python rejects integers with thousands of digits. Eight digits already exceed the Unicode range.
_OVERLONG_CHAR_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

_FEED_CHARS = 1 << 16
_MAX_LINK_DENSITY = 0.6
# Minimum fraction of the dense text that the main content element must contain.
_MAIN_REGION_FRACTION = 0.8


def extract_main_text(
    pages: DataFrame,
    sigma: float = 1.0,
    html_column: str = "html",
    text_column: str = "text",
) -> DataFrame:
    """Add a column with each page's main text, one block per line in document order.

    Character references are decoded and whitespace within a block is collapsed. ``sigma`` is the
    smoothing width, in lines. Null pages, empty pages and pages without main content produce an
    empty string. Pages are never truncated, and malformed markup is parsed on a best-effort basis.
    Rows are processed independently, and an existing ``text_column`` is overwritten.
    """
    if sigma <= 0:
        raise ValueError("The smoothing width has to be above 0")

    @arrow_udf("string")
    def extract_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sources = (
                page.as_py().decode(errors="replace")
                for page in arrays.to_utf8_bytes(batch)
            )
            yield pa.array(
                [extract_page_text(source, sigma) for source in sources], pa.string()
            )

    corpus = Corpus.of(pages, html_column)
    return corpus.restore(
        corpus.rows, {text_column: extract_text.asNondeterministic()("text")}
    )


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    """Extract the main text from a single HTML page."""
    parser, html = _LineParser(), _OVERLONG_CHAR_REFERENCE.sub(r"&#\1", html)
    for start in range(0, len(html), _FEED_CHARS):
        parser.feed(html[start : start + _FEED_CHARS])
    parser.close()
    lines = parser.lines
    weights = np.array(
        [0 if line.element.furniture else line.plain for line in lines], float
    )
    in_article = np.array([line.element.article > 0 for line in lines], bool)
    if weights[in_article].any():
        weights[~in_article] = 0
    if not weights.any():
        return ""
    ratios = gaussian_smooth(weights / [max(1, line.tags) for line in lines], sigma)
    is_dense = ratios >= min(two_means_threshold(ratios), ratios[weights > 0].max())
    region = parser.region(weights * is_dense)
    return "\n".join(
        line.text
        for line in lines
        if line.element.container in region
        and not line.element.furniture
        and (
            line.element.heading
            or line.plain >= (1 - _MAX_LINK_DENSITY) * len(line.text)
        )
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of ``values``."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    means = np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel)
    return means[radius:-radius]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster in the optimal two-means split on a log scale."""
    sorted_values = np.sort(values)
    lower_sizes = np.arange(1, len(sorted_values))
    if not len(lower_sizes):
        return sorted_values[0]
    logs = np.log1p(sorted_values)
    between_variance = np.cumsum(logs - logs.mean())[:-1] ** 2 / (
        lower_sizes * lower_sizes[::-1]
    )
    return sorted_values[1 + np.argmax(between_variance)]


class _Element(NamedTuple):
    """An open element and its inherited state. Containers are numbered from 1 in document order."""

    tag: str = ""
    container: int = 0
    article: int = 0
    furniture: bool = False
    title_block: bool = False
    unseen: bool = False
    link: bool = False
    heading: bool = False


class _Line(NamedTuple):
    """A text block with its non-link character count and the tag count since the previous line."""

    text: str
    plain: int
    tags: int
    element: _Element


class _LineParser(HTMLParser):
    """Streaming parser that groups text into lines, keeping only the stack of open elements."""

    def __init__(self) -> None:
        super().__init__()
        self.lines: list[_Line] = []
        self._parents, self._articles = [0], [0]
        self._stack, self._open = [_Element()], Counter()
        self._parts: list[str] = []
        self._linked = self._tags = 0
        self._owner: _Element | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            if tag != "br":
                self._close("p")
        if tag in _SIBLING_CLOSED_TAGS and self._stack[-1].tag == tag:
            self._close(tag)
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._stack.append(self._opened(tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if element.unseen:
            return
        if not data.isspace():
            if self._owner is None or (self._owner.furniture and not element.furniture):
                self._parts, self._linked, self._owner = [], 0, element
            elif element.furniture and not self._owner.furniture:
                return
            self._linked += len(" ".join(data.split())) if element.link else 0
        self._parts.append(data)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        # Some stdlib versions raise on unknown sections. Treat them as comments, as browsers do.
        return self.parse_bogus_comment(start)

    def close(self) -> None:
        super().close()
        self._end_line()

    def region(self, weights: np.ndarray) -> range:
        """Return the container ids of the innermost subtree with most of the line ``weights``."""
        container_ids = np.array([line.element.container for line in self.lines])
        totals = np.bincount(container_ids, weights, len(self._parents)).tolist()
        subtree_ends = list(range(1, len(totals) + 1))
        for container in range(len(totals) - 1, 0, -1):
            parent = self._parents[container]
            totals[parent] += totals[container]
            subtree_ends[parent] = max(subtree_ends[parent], subtree_ends[container])
        root = max(
            i
            for i, total in enumerate(totals)
            if total >= _MAIN_REGION_FRACTION * totals[0]
        )
        if self._articles[root]:
            return range(self._articles[root], subtree_ends[self._articles[root]])
        # A single-line container is just a paragraph, so move up to include its siblings.
        container_ids.sort()
        while (
            root
            and np.ptp(np.searchsorted(container_ids, [root, subtree_ends[root]])) < 2
        ):
            root = self._parents[root]
        return range(root, subtree_ends[root])

    def _opened(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent = self._stack[-1]
        if tag == "main":
            # <main> is never boilerplate, regardless of ancestor names or unclosed tags.
            parent = parent._replace(furniture=False)
        container = parent.container
        article = parent.article
        if tag in _CONTAINER_TAGS:
            container = len(self._parents)
            if tag in ("article", "main") or attributes.get("role") == "main":
                article = container
            self._parents.append(parent.container)
            self._articles.append(article)
        markers = {tag} & _BOILERPLATE_TAGS
        if attributes and tag not in ("html", "body", "main"):
            markers |= _extract_attribute_keywords(attributes) & _BOILERPLATE_KEYWORDS
        # Headings inside an article's own header count as content.
        title_block = parent.title_block and not markers
        title_block |= markers == {"header"} and article > 0 and not parent.furniture
        style = (attributes.get("style") or "").replace(" ", "").lower()
        return _Element(
            tag,
            container,
            article,
            (parent.furniture or bool(markers))
            and not (title_block and tag in _HEADING_TAGS),
            title_block,
            parent.unseen
            or tag in _NON_CONTENT_TAGS
            or "hidden" in attributes
            or "display:none" in style,
            (
                "href" in attributes
                if tag == "a"
                else parent.link and tag not in _BLOCK_TAGS
            ),
            parent.heading or tag in _HEADING_TAGS,
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed descendants."""
        remaining = max(self._open[tag] - 1, 0)
        while self._open[tag] > remaining:
            self._open[self._stack.pop().tag] -= 1

    def _end_line(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.lines.append(
                _Line(text, len(text) - self._linked, self._tags, self._owner)
            )
            self._tags = 0
        self._parts, self._linked, self._owner = [], 0, None


def _extract_attribute_keywords(attributes: dict[str, str | None]) -> set[str]:
    """Return the keywords in an element's class, id and role, skipping names like ``has-menu``."""
    keywords = set()
    for attribute in ("class", "id", "role"):
        for name in (attributes.get(attribute) or "").split():
            parts = {part.lower() for part in _NAME_PARTS.findall(name)}
            keywords |= set() if parts & _MODIFIER_KEYWORDS else parts
    return keywords
