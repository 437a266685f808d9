"""Main text of web pages, without what a site repeats on its pages.

A page is read into a tolerant element tree.  Elements that HTML or their class names mark as menus,
adverts, comments and the like are left out.  What remains, in articles too, is checked against the
site: every subtree is hashed, Spark counts beside how many differing texts of a host each hash
occurs, and subtrees that recur there are template and are deleted; within an article only those on
most pages of the host are, for articles may have a sentence in common.  Copies of an article, also with
a few other words, count as one text, so its paragraphs stay.  The main text is that of the page's
articles, or all that is left if they hold less than half of it, as the cards of a teaser list do.

Only hashes are shuffled for the counts, and a hash of a large host is counted in parts first, so host
sizes don't matter.  Of the pages themselves, those that may hold template are shuffled to meet it.

Defined results: a null, empty or text-free page has an empty text; a null url belongs to one
unnamed host; repeated rows are extracted alike and count as one page; an empty table gives an empty
result; output columns replace input columns of the same name.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from reelwise.llm.text import maybe_among
from reelwise.session import ensure_checkpoint_dir

#: A subtree is template if it stands beside at least so many differing texts of its host.
MIN_PAGES = 5
#: With fewer characters it may as well be a heading, a "Yes." or a number that texts have in common, so it
#: must also be on such a share of the host's pages; short cells are data and only go with their table.
SHORT, MIN_PAGE_SHARE = 40, 0.2
#: Within an article, texts may well share a sentence; there, template stands beside such a share of the host's pages.
MIN_ARTICLE_SHARE = 0.5

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is no markup: only their own end tag ends them.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
DROPPED = frozenset("head script style noscript template svg math canvas iframe object nav header footer aside form button "
                    "select textarea title dialog menu xmp noembed noframes audio video".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr img".split())
#: Whole class names and ids that mark an element as something else than main text.  Names that text
#: blocks have as well, such as ``widget`` or ``notice``, are left to the counts of each site.
MARKS = frozenset("ad ads advert adverts advertisement advertisements advertising adsense ad-banner ad-container ad-slot ad-wrapper "
                  "sponsored promo sidebar left-sidebar right-sidebar sidebar-left sidebar-right menu main-menu nav-menu nav navbar "
                  "main-nav site-nav navigation main-navigation site-navigation post-navigation breadcrumb breadcrumbs header "
                  "site-header page-header footer site-footer page-footer masthead cookie-banner cookie-consent cookie-notice "
                  "cookie-bar gdpr newsletter newsletter-signup subscribe signup login share-buttons social-share social-links "
                  "sharing related-posts related-articles popup modal toolbar pagination pager skip-link".split())
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
COMMENTS = frozenset("comment comments commentlist comment-list comment-body comment-section comment-form comment-respond "
                     "comments-area comments-list comments-section user-comments disqus disqus_thread respond replies".split())
#: A start tag that ends an open element of the same row.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}, "body": {"head"}}
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|</([a-zA-Z][^\s/>]*)[^>]*>|<([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")


class Element:
    """One element: its parts are texts and further elements, in page order."""

    __slots__ = ("name", "parts", "dropped", "comments")

    def __init__(self, name: str, attributes: str = ""):
        self.name, self.parts = name, []
        self.dropped, self.comments = name in DROPPED, False
        if attributes and name not in ("html", "body", "article", "main"):
            self._look(attributes)

    def _look(self, attributes: str) -> None:
        for kind, *values in _ATTRIBUTE.findall(attributes):
            value, kind = "".join(values).lower(), kind.lower()
            if kind == "role":
                self.dropped |= value in ROLES
            elif kind in ("hidden", "aria-hidden"):
                self.dropped |= kind == "hidden" or value == "true"
            elif kind in ("class", "id"):
                names = value.split()
                self.comments |= not COMMENTS.isdisjoint(names)
                self.dropped |= self.comments or not MARKS.isdisjoint(names)


def parse(page: str) -> Element:
    """The element tree of a page; broken markup is read as far as it goes."""
    root = Element("#page")
    open_, at = [root], 0
    while match := _TOKEN.search(page, at):
        if match.start() > at:
            open_[-1].parts.append(html.unescape(page[at:match.start()]))
        at = match.end()
        end, start, attributes = match.groups()
        if end:
            end = end.lower()
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].name == end), 0)
            if depth:
                del open_[depth:]
        elif start:
            start = start.lower()
            if start not in INLINE:
                while open_[-1].name == "p" or open_[-1].name in ENDS.get(start, ()):
                    open_.pop()
            element = Element(start, attributes)
            open_[-1].parts.append(element)
            if start in RAW:
                close = re.compile(rf"</{start}\b[^>]*>", re.I).search(page, at)
                at = close.end() if close else len(page)
            elif start not in VOID and not attributes.endswith("/"):
                open_.append(element)
    if at < len(page):
        rest = page[at:]
        cut = re.search(r"<[a-zA-Z/!][^<]*\Z", rest)  # a tag that the page's end cuts off
        open_[-1].parts.append(html.unescape(rest[:cut.start()] if cut else rest))
    return root


def _holds_article(element: Element) -> bool:
    todo = [element]
    while todo:
        e = todo.pop()
        if e.name in ("article", "main"):
            return True
        todo += [p for p in e.parts if isinstance(p, Element) and not p.comments]
    return False


def _stays(element: Element) -> bool:
    return not element.dropped or (element.name not in DROPPED and not element.comments and _holds_article(element))


def _walk(top: Element, template: frozenset[int] = frozenset(), hashes: dict[Element, int] | None = None) -> str:
    """Text below an element in page order, without dropped elements and template subtrees."""
    texts, todo = [], [top]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            texts.append(part)
        elif part is top or _stays(part):
            if template and part is not top and hashes[part] in template:
                continue
            space = [] if part.name in INLINE else [" "]
            todo += [*space, *reversed(part.parts), *space]
    return " ".join("".join(texts).split())


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def _longer(a: str, b: str) -> str:
    return max(a, b, key=lambda text: (len(text), text))


def _gist(text: str) -> int:
    """The smallest hash of 16 bytes in a row, which copies with a few other words mostly share."""
    data = text.encode("utf-8", "surrogatepass")
    if len(data) <= 16:
        return _hash(text)
    eights, least = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)), []
    for at in range(0, len(eights) - 8, 65_536):  # in pieces, as a long text would need many times its size
        end = min(at + 65_536, len(eights) - 8)
        hashes = eights[at:end] * np.uint64(0x9E3779B97F4A7C15) + eights[at + 8:end + 8]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        least.append(int((hashes ^ hashes >> np.uint64(32)).min()))
    return min(least) - (1 << 63)


def _articles(root: Element) -> list[Element]:
    found, todo = [], [root]
    while todo:
        e = todo.pop()
        if e.name in ("article", "main"):
            found.append(e)
        elif not e.comments and e.name not in DROPPED:
            todo += [p for p in reversed(e.parts) if isinstance(p, Element)]
    return found


def _within_articles(root: Element) -> list[Element]:
    """All elements below the page's articles."""
    found = [p for a in _articles(root) for p in a.parts if isinstance(p, Element)]
    for e in found:
        found += [p for p in e.parts if isinstance(p, Element)]
    return found


def subtree_hashes(root: Element) -> dict[Element, int]:
    """A signed 64-bit hash of every element's name, texts and inner elements, complemented within articles."""
    order, hashes = [root], {}
    for e in order:
        order += [p for p in e.parts if isinstance(p, Element)]
    for e in reversed(order):
        inner = (" ".join(p.split()) if isinstance(p, str) else str(hashes[p]) for p in e.parts)
        hashes[e] = _hash("\0".join((e.name, *inner)))
    for e in _within_articles(root):
        hashes[e] = ~hashes[e]
    return hashes


def main_text(page: str | None, template: frozenset[int] = frozenset()) -> str:
    root = parse(page or "")
    hashes = subtree_hashes(root) if template else None
    whole = _walk(root, template, hashes)
    articles = " ".join(filter(None, (_walk(a, template, hashes) for a in _articles(root))))
    return articles if 2 * len(articles) >= len(whole) else whole


def template_candidates(page: str | None) -> list[tuple[int, int, int, bool]]:
    """Hash, length and surroundings of every subtree that stays on a page, and whether it is within an article.

    The surroundings are the gist of the longest text outside the subtree, so a subtree has as many
    as there are differing texts that it stands beside, however often each is copied.
    """
    root = parse(page or "")
    hashes, texts, spans, todo = subtree_hashes(root), [], [], [root]
    within = {hashes[e] for e in _within_articles(root)}
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            if text := " ".join(part.split()):
                texts.append(text)
        elif isinstance(part, tuple):
            spans.append((*part, len(texts)))
        elif part is root or _stays(part):
            if part.name not in INLINE and part.name not in ("#page", "html", "body"):
                todo.append((hashes[part], SHORT if part.name in ("td", "th") else 1, len(texts)))
            todo += reversed(part.parts)
    size = [0, *accumulate(map(len, texts))]
    before = ["", *accumulate(texts, _longer)]
    after = ["", *accumulate(reversed(texts), _longer)][::-1]
    found = {h: (size[end] - size[start], _longer(before[start], after[end]))
             for h, least, start, end in spans if size[end] - size[start] >= least}
    gists = {around: _gist(around) for _, around in found.values()}
    return [(h, n, gists[around], h in within) for h, (n, around) in found.items()]


def extract_text(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``pages`` with the main ``text`` of each and its code points, ``n_chars``."""

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(host, page, *found) for host, page, text in batch.itertuples(index=False) for found in template_candidates(text)]
            yield pd.DataFrame(rows, columns=["_host", "_page", "_part", "_size", "_around", "_inside"])

    @pandas_udf("string")
    def text(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for batch, template in batches:
            yield pd.Series([main_text(p, frozenset(() if t is None else t)) for p, t in zip(batch, template, strict=True)], dtype=object)

    ensure_checkpoint_dir(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"://([^/?#]*)", 1)), F.lit(""))
    keyed = pages.withColumns({"_host": host, "_page": F.xxhash64(F.col(page))})
    # Kept, so that pages are parsed once for the counts and for what they hold of the template.
    seen = keyed.select("_host", "_page", F.col(page).alias("_text")).mapInPandas(
        candidates, "_host string, _page long, _part long, _size long, _around long, _inside boolean").checkpoint()
    counts = (seen.select("_host", "_part", "_size", "_inside", "_around").distinct().groupBy("_host", "_part", "_size", "_inside")
              .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= MIN_PAGES))
    hosts = seen.groupBy("_host").agg(F.approx_count_distinct("_page").alias("_pages"))
    least = F.when(F.col("_inside"), MIN_ARTICLE_SHARE).when(F.col("_size") < SHORT, MIN_PAGE_SHARE).otherwise(0.0)
    common = counts.join(hosts, "_host").where(F.col("_n") >= least * F.col("_pages")).select("_host", "_part")
    template = seen.join(common, ["_host", "_part"]).groupBy("_host", "_page").agg(F.collect_set("_part").alias("_template")).checkpoint()
    # Only pages that may hold template travel to meet it.
    which = F.xxhash64("_host", "_page")
    maybe = maybe_among(template.select(which.alias("_id")), which)
    none = F.lit(None).cast("array<long>")
    met = keyed.where(maybe).join(template, ["_host", "_page"], "left").unionByName(keyed.where(~maybe).withColumn("_template", none))
    return (met.withColumn("text", text(F.col(page), F.col("_template")))
            .withColumn("n_chars", F.length("text").cast("long")).drop("_host", "_page", "_template"))
