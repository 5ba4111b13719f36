"""Main text of web pages, with each site's template removed.

Every element of a page is reduced to a hash of its subtree.  Subtrees that
recur beside different texts of one host belong to the site, not to the page;
Spark counts these texts per host and subtree, and such subtrees are deleted.  Elements that say what they
are (navigation, forms, adverts, comments and the like) go too, and where a page
marks its article, only text inside it is kept.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrail.session import materialize

# A subtree is part of a host's template if it stands beside this many different texts.
RECURRING_TEXTS = 5
# What two addresses of one page may differ in: scripts, styles and attributes.
MARKUP = r"(?is)<(script|style)\b.*?</\1|<[^>]*>"

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>",
    re.S)
NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)""", re.I)

RAW = set("script style title textarea noscript template iframe xmp".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol p pre search section summary table
tbody td tfoot th thead tr ul""".split())
PROSE = set("p h1 h2 h3 h4 h5 h6 li dd dt blockquote pre td th tr caption figcaption summary".split())
FRAME = {"html", "body", "main", "article"}
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
# Elements that are never main text, and words in class, id or role that say so.
OUTSIDE = set("head nav footer aside form button select dialog menu search svg canvas object audio video".split()) | RAW
NOT_ARTICLE = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo comment comments disqus
replies respond cookie cookies consent gdpr notice notices alert popup modal newsletter subscribe signup paywall share
sharing social related recommended breadcrumb breadcrumbs pagination complementary search""".split())
LAYOUT = set("banner contentinfo footer header masthead menu nav navbar navigation sidebar toolbar widget".split())


@dataclass
class Element:
    tag: str
    parent: int
    outside: int  # 2: not main text, 1: site layout around it, 0: neither
    parts: list = field(default_factory=list)
    letters: int = 0
    digest: int = 0
    end: int = 0  # the number of the first element after the subtree


def _outside(tag: str, attributes: str, inherited: int, in_article: bool) -> int:
    if tag in OUTSIDE or tag == "header" and not in_article or HIDDEN.search(attributes):
        return 2
    if tag in ("article", "main") and inherited == 1:
        inherited = 0
    if tag not in ("html", "body", "main") and attributes:
        words = {w for m in NAMES.finditer(attributes) for w in re.split(r"[^a-z]+", (m[2] or m[3] or m[4] or "").lower())}
        if words & NOT_ARTICLE:
            return 2
        if tag != "article" and words & LAYOUT:
            return max(inherited, 1)
    return inherited


class Page:
    """A page's elements with subtree hashes, and its text pieces by block."""

    def __init__(self, html: str | None):
        self.elements = [Element("", -1, 0)]
        self.pieces: list[tuple[int, int, str]] = []  # block, element, text
        self.stack, self.block, self.articles = [0], 0, 0
        html, at = html or "", 0
        while at < len(html):
            found = TOKEN.search(html, at)
            self._text(html[at:found.start() if found else len(html)])
            if not found:
                break
            at = found.end()
            tag = (found[2] or found[5] or "").lower()
            if tag and (found[1] or found[4]):
                self._end(tag)
            elif tag:
                self._start(tag, found[3] or found[6] or "")
                if tag in RAW:
                    close = re.compile(rf"</{re.escape(tag)}\b", re.I).search(html, at)
                    at = close.start() if close else len(html)
        while self.stack:
            self._pop()

    def _text(self, raw: str) -> None:
        if raw:
            text = unescape(raw) if "&" in raw else raw
            self.pieces.append((self.block, self.stack[-1], text))
            squeezed = " ".join(text.split())
            if squeezed:
                self.elements[self.stack[-1]].parts.append(squeezed)
                self.elements[self.stack[-1]].letters += len(squeezed)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self._close({"p"})
            self.block += 1
        if tag in CLOSES:
            self._close(CLOSES[tag])
        if tag == "br":
            self.pieces.append((self.block, self.stack[-1], " "))
        if tag not in VOID:
            above = self.elements[self.stack[-1]]
            self.articles += tag == "article"
            self.elements.append(Element(tag, self.stack[-1], _outside(tag, attributes, above.outside, self.articles > 0)))
            self.stack.append(len(self.elements) - 1)

    def _close(self, tags: set[str]) -> None:
        """Close the nearest of ``tags`` that no other container holds open."""
        for depth in range(len(self.stack) - 1, 0, -1):
            tag = self.elements[self.stack[depth]].tag
            if tag in tags:
                while len(self.stack) > depth:
                    self._pop()
                return
            if tag in BLOCKS:
                return

    def _end(self, tag: str) -> None:
        if tag in BLOCKS:
            self.block += 1
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.elements[self.stack[depth]].tag == tag:
                while len(self.stack) > depth:
                    self._pop()
                return
            if self.elements[self.stack[depth]].tag in FRAME and tag not in FRAME:
                return

    def _pop(self) -> None:
        element = self.elements[self.stack.pop()]
        element.end = len(self.elements)
        self.articles -= element.tag == "article"
        element.digest = xxhash.xxh64_intdigest("\0".join([element.tag, *element.parts])) - (1 << 63)
        element.parts = []
        if self.stack:
            above = self.elements[self.stack[-1]]
            above.parts.append(f"\1{element.digest}")
            above.letters += element.letters

    def template_candidates(self) -> dict[int, int]:
        """Hashes of subtrees that may be template: containers with less than half the page's text.

        Each comes with a hash of the longest piece of text outside it, which tells
        the page's story from others even if little else on the page is its own.
        """
        longest = sorted(((-len(text.strip()), element, text) for _, element, text in self.pieces), key=lambda p: p[:2])
        found = {}
        for at, e in enumerate(self.elements[1:], 1):
            if e.tag in BLOCKS and e.tag not in PROSE and e.tag not in FRAME and 0 < e.letters * 2 < self.elements[0].letters:
                beside = next(text for _, element, text in longest if not at <= element < e.end)
                found[e.digest] = xxhash.xxh64_intdigest(beside) - (1 << 63)
        return found

    def text(self, template: set[int]) -> str:
        """Blocks of main text, joined by blank lines, without subtrees in ``template``."""
        removable = self.template_candidates().keys() & template
        gone, inside = [False], {"article": [False], "main": [False]}
        for e in self.elements[1:]:
            gone.append(gone[e.parent] or e.outside == 2 or e.digest in removable and e.tag in BLOCKS - PROSE - FRAME)
            for tag, marks in inside.items():
                marks.append(marks[e.parent] or e.tag == tag)
        for marks in (*inside.values(), [True] * len(gone)):
            blocks: dict[int, list[str]] = {}
            for block, element, text in self.pieces:
                if marks[element] and not gone[element] and (marks is inside["article"] or self.elements[element].outside == 0):
                    blocks.setdefault(block, []).append(text)
            found = [text for parts in blocks.values() if (text := " ".join("".join(parts).split()))]
            if found:
                return "\n\n".join(found)
        return ""


def host_of(url: Column) -> Column:
    """The host of a URL in lower case; empty for a null or relative one."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", recurring: int = RECURRING_TEXTS,
              keep: list[str] | None = None) -> DataFrame:
    """Add ``main_text`` to every page; the columns in ``keep`` (default: all) pass through.

    Blocks are joined by two line breaks, white space inside them becomes one
    space, and ``<br>`` counts as white space.  A null page, or one without main
    text, gives an empty text.  A subtree is template once it stands beside
    ``recurring`` different texts of its host, however many pages the host has.  An
    article under many URLs or with changing additions stays, since its parts always
    stand beside each other.
    """
    html, host = F.col(html_col).cast("string"), host_of(F.col(url_col))
    key = F.xxhash64(host, F.regexp_replace(html, MARKUP, "<"))
    kept = [c for c in keep or pages.columns if c.lower() != "main_text"]
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema.fields}

    def hashes(batches):
        for batch in batches:
            found = [list(Page(html.as_py()).template_candidates().items()) for html in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(found, pa.map_(pa.int64(), pa.int64()))],
                                  ["page", "host", "subtrees"])

    def extract(batches):
        for batch in batches:
            last = batch.num_columns
            texts = [Page(html.as_py()).text(set(template.as_py() or ()))
                     for html, template in zip(batch.column(last - 2), batch.column(last - 1))]
            yield pa.record_batch([*batch.columns[:-2], pa.array(texts, pa.string())], [*batch.schema.names[:-2], "main_text"])

    seen = pages.select(key.alias("page"), host.alias("host"), html.alias("html")).mapInArrow(
        hashes, "page long, host string, subtrees map<long, long>")
    subtrees = seen.select("page", "host", F.explode("subtrees").alias("subtree", "beside")).distinct()
    # Written out, since few subtrees recur: joins can then broadcast them.
    common = materialize(subtrees.select("host", "subtree", "beside").distinct().groupBy("host", "subtree")
                         .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= recurring).select("host", "subtree"))
    template = (subtrees.join(common, ["host", "subtree"]).groupBy("page")
                .agg(F.collect_list("subtree").alias("_template")))
    rows = pages.select(*[F.col(f"`{c}`") for c in kept], html.alias("_html"), key.alias("_page"))
    joined = rows.join(template, F.col("_page") == F.col("page"), "left").select(
        *[F.col(f"`{c}`") for c in kept], "_html", "_template")
    return joined.mapInArrow(extract, ", ".join([*[f"`{c}` {kinds[c]}" for c in kept], "main_text string"]))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return main_text(pages, keep=["page_id", "url"]).select("page_id", "url", F.col("main_text").alias("text"),
                       F.length("main_text").cast("long").alias("n_chars"))
