"""Main text of web pages, found by scoring the tree of their elements.

Every paragraph passes points to the elements around it: one, one more for each
comma, and up to three for its length; the element that holds it gets all of
them, the next one half, and so on up. An element's points are discounted by
the share of its text that stands in links. The best element is the article.
What stands beside it, be it a section, a paragraph, a heading or loose text, is
kept with it unless it is mostly links and has few points. Menus, headers, footers,
sidebars, notices, adverts, forms, scripts and reader comments are known by
their tags, roles, classes and ids and never count. A wrapper whose class only tells of
such a part, as in sticky-header, is known by holding nearly all of the page's text.

Within a block, white space becomes one space; blocks are joined by an empty
line in page order.

Edge cases: null and empty pages, and pages with nothing but what is left out,
have an empty text. Broken markup is read as far as it goes: unclosed elements
end with the one around them, and elements may be nested to any depth. Repeated rows get equal results and null ids
stay. Columns other than the id, the URL and the page don't matter.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/<>]*+)([^<>]*+)>""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")

# Elements whose content is not page text, up to their end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "xmp", "noframes"}
LEFT_OUT = {"nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "object", "canvas"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
PARAGRAPHS = {"p", "pre", "blockquote", "li", "dt", "dd", "td", "th", "h1", "h2", "h3", "h4", "h5", "h6", "figcaption", "caption", "summary", "address"}
CONTAINERS = {"html", "head", "body", "main", "article", "section", "div", "ul", "ol", "dl", "table", "thead", "tbody", "tfoot", "tr", "fieldset", "figure", "details", "center", "hgroup"}
BLOCKS = PARAGRAPHS | CONTAINERS | LEFT_OUT
# Words in a class, id or role that mark what isn't the article.
UNWANTED = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|banners?|breadcrumbs?|comments?|commentlist|disqus|consent|cookies?|footer|gdpr|header|masthead|menu|"
    r"modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|promoted|related|replies|respond|share|sharing|sidebar|"
    r"skip|social|sponsor|sponsored|subscribe|toolbar|complementary|contentinfo|search)(?:$|[\s_-])|(?:^|\s)widget(?:$|[\s_-])",
    re.IGNORECASE,
)
_COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|commentlist|disqus|replies|respond)(?:$|[\s_-])", re.IGNORECASE)
# An element with a class, id or role of such a part is a wrapper instead if it holds more than this share of the text, and
# the page's heading, its article or some paragraphs. Reader comments can be longer than the article, so there only a heading counts.
WRAPPER_SHARE = 0.75
WRAPPER_PARAGRAPHS = 3
# Says what a page has or lacks, as in has-sidebar; the element with such a class isn't that part itself.
_ABOUT = re.compile(r"(?<![^\s_-])(?:no|not|has|have|with|without)[_-]\S+", re.IGNORECASE)
TAG_POINTS = {"article": 25.0, "main": 15.0, "section": 3.0, "div": 3.0, "td": 2.0, "ul": -3.0, "ol": -3.0, "table": -3.0}
# What stands beside the article belongs to it if no larger share of its text is in links.
MOST_LINKED = 0.5
# Elements that a new one ends if they are still open.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


SHOWN, MARKED, COMMENTS, HIDDEN = range(4)


def _standing(tag: str, attributes: str) -> int:
    """Whether an element is page text, is marked as another part of the page, or never shows text of the article."""
    if tag in LEFT_OUT:
        return HIDDEN
    for name, value in _ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), value.strip("\"'")
        found = SHOWN
        if name == "hidden" or name == "aria-hidden" and value == "true":
            found = HIDDEN
        elif name in ("class", "id", "role") and UNWANTED.search(value) and UNWANTED.search(about := _ABOUT.sub("", value)):
            found = COMMENTS if _COMMENTS.search(about) else MARKED
        if found:
            return SHOWN if tag in ("html", "body", "article", "main") else found
    return SHOWN


class _Page:
    """Elements as (parent, tag) in page order, and the text blocks with the element that holds each."""

    def __init__(self, source: str):
        self.parent, self.tag, self.standing = [0], [""], [SHOWN]
        self.blocks: list[tuple[int, str, int]] = []
        self.open = [0]
        self.n_open: Counter[str] = Counter()
        self.runs: list[str] = []
        self.linked = self.in_link = 0
        at = 0
        while m := _TAG.search(source, at):
            self._text(source[at : m.start()])
            at = m.end()
            if name := m[2] or m[5]:
                name = name.lower()
                if m[1] or m[4]:
                    self._end(name)
                else:
                    self._start(name, m[3] or m[6] or "")
                    if name in RAW and not (name == "svg" and (m[3] or m[6] or "").endswith("/")):
                        end = re.compile(f"</{name}(?=[\\s/>])[^>]*>", re.IGNORECASE).search(source, at)
                        at = end.end() if end else len(source)
        self._text(source[at:])
        self._flush()

    def _text(self, run: str) -> None:
        if run and self.standing[self.open[-1]] != HIDDEN:
            run = html.unescape(run) if "&" in run else run
            self.runs.append(run)
            self.linked += len(run) if self.in_link else 0

    def _flush(self) -> None:
        if self.runs:
            if text := " ".join("".join(self.runs).split()):
                self.blocks.append((self.open[-1], text, min(self.linked, len(text))))
            self.runs, self.linked = [], 0

    def _close(self, depth: int) -> None:
        for k in self.open[depth:]:
            self.n_open[self.tag[k]] -= 1
        del self.open[depth:]

    def _start(self, name: str, attributes: str) -> None:
        if name == "a":
            self.in_link = 1
        elif name == "br":
            self.runs.append(" ")
        if name in VOID or name in RAW:
            if name == "hr":
                self._flush()
            return
        standing = _standing(name, attributes)
        if name in BLOCKS or standing:
            self._flush()
            self.in_link = 0
            if name in BLOCKS and self.tag[self.open[-1]] == "p":
                self._close(len(self.open) - 1)
            closes = CLOSES.get(name, ())
            for k in range(len(self.open) - 1, 0, -1) if any(self.n_open[c] for c in closes) else ():
                tag = self.tag[self.open[k]]
                if tag in closes:
                    self._close(k)
                elif tag in CONTAINERS:
                    break
            self.parent.append(self.open[-1])
            self.tag.append(name)
            self.standing.append(HIDDEN if self.standing[self.open[-1]] == HIDDEN else standing)
            self.n_open[name] += 1
            self.open.append(len(self.tag) - 1)

    def _end(self, name: str) -> None:
        if name == "a":
            self.in_link = 0
        for k in range(len(self.open) - 1, 0, -1) if self.n_open[name] else ():
            if self.tag[self.open[k]] == name:
                self._flush()
                self._close(k)
                return
        if name in BLOCKS:
            self._flush()


def _article_blocks(page: _Page) -> list[tuple[int, str, int]]:
    """The text blocks outside elements marked as another part of the page, wrappers excepted."""
    n = len(page.tag)
    size, paragraphs, dropped = [0] * n, [0] * n, [False] * n
    headed, articles = [tag in ("h1", "main") for tag in page.tag], [tag == "article" for tag in page.tag]
    for holder, text, _ in page.blocks:
        size[holder] += len(text)
        paragraphs[holder] += page.tag[holder] in PARAGRAPHS
    for k in range(n - 1, 0, -1):
        size[page.parent[k]] += size[k]
        paragraphs[page.parent[k]] += paragraphs[k]
        headed[page.parent[k]] |= headed[k]
        articles[page.parent[k]] |= articles[k]
    for k in range(1, n):
        whole = headed[k] or page.standing[k] == MARKED and (articles[k] or paragraphs[k] >= WRAPPER_PARAGRAPHS)
        dropped[k] = dropped[page.parent[k]] or page.standing[k] != SHOWN and not (whole and size[k] > WRAPPER_SHARE * size[0])
    return [block for block in page.blocks if not dropped[block[0]]]


def main_text(source: str) -> str:
    """The article's text, or an empty string."""
    page = _Page(source)
    blocks = _article_blocks(page)
    n = len(page.tag)
    points, size, linked = [0.0] * n, [0] * n, [0] * n
    for holder, text, in_links in blocks:
        size[holder] += len(text)
        linked[holder] += in_links
        element = page.parent[holder] if page.tag[holder] in PARAGRAPHS else holder
        share = 1 + text.count(",") + text.count("、") + min(len(text) / 100, 3)
        # So far up a share no longer changes the sum of the others.
        while share > 1e-12:
            points[element] += share
            if not element:
                break
            element, share = page.parent[element], share / 2
    for k in range(n - 1, 0, -1):
        size[page.parent[k]] += size[k]
        linked[page.parent[k]] += linked[k]
    score = [
        (points[k] + TAG_POINTS.get(page.tag[k], 0.0)) * (1 - linked[k] / size[k]) if size[k] and page.tag[k] not in PARAGRAPHS else float("-inf")
        for k in range(n)
    ]
    if not blocks:
        return ""
    best = max(range(n), key=score.__getitem__)
    around = page.parent[best] if best else None
    least = max(10.0, 0.2 * score[best])
    kept = [k == best or k > 0 and page.parent[k] == around and (linked[k] <= MOST_LINKED * size[k] or score[k] >= least) for k in range(n)]
    for k in range(1, n):
        kept[k] = kept[k] or kept[page.parent[k]]
    return "\n\n".join(
        text for holder, text, in_links in blocks if kept[holder] or holder == around and in_links <= MOST_LINKED * len(text)
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """Each page's id, URL, main text and its length in code points."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(source.as_py() or "") for source in batch.column("html")]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(task, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
