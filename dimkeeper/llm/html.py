"""Main text of web pages, by what a page says about itself and by its site's style tree.

Pages of one host are merged into a tree of element paths.  A node's importance
is the entropy of its content and of its children's layout over the host's
different pages, copies counting once: what every page repeats has next to none.  Elements that are menus,
headers, adverts and the like by their tag or role go in any case, forms and those
named so by their class or id unless they hold the page's own article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimkeeper.llm.graph import stored

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup td th time tt u var wbr".split()
)
#: Elements without main text, whatever their content.
OUTSIDE = set(
    "aside button canvas dialog footer head header iframe input menu nav noscript object script select style svg "
    "template textarea title".split()
)
OUTSIDE_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Classes and ids that name such elements.
OUTSIDE_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header masthead menu modal nav navbar navigation newsletter notice notices notification popup promo promoted "
    "related replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
MAIN = {"article", "main"}
#: What a start tag ends if it is still open, up to the nearest of the given containers.
_BLOCKS = set("address article aside blockquote center div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
_ENDS = {**{tag: ({"p"}, {"button", "table", "td", "th"}) for tag in _BLOCKS}, "li": ({"li"}, {"ul", "ol"})}
_ENDS |= {tag: ({"dt", "dd"}, {"dl"}) for tag in ("dt", "dd")} | {"tr": ({"tr"}, {"table"})}
_ENDS |= {tag: ({"td", "th"}, {"tr", "table"}) for tag in ("td", "th")}
GAMMA = 0.9


@lru_cache(1 << 14)
def _path(before: int, step: str) -> int:
    """The hash of an element's path."""
    path = blake2b(f"{before}/{step}".encode("utf-8", "surrogatepass"), digest_size=8)
    return int.from_bytes(path.digest(), signed=True)


class _Element:
    __slots__ = ("tag", "path", "outside", "main", "begin", "layout", "named", "before", "first_node")

    def __init__(self, tag: str, path: int, outside: bool, main: bool, begin: int):
        self.tag, self.path, self.outside, self.main, self.begin, self.layout = tag, path, outside, main, begin, []
        self.named, self.before, self.first_node = False, None, 0


class _Page(HTMLParser):
    """Reads a page into blocks of text outside of menus and the like.

    ``blocks`` holds (text, whether in an article, paths of the elements around);
    ``nodes`` holds (path, content, layout) of every element that has text.  A path
    is the hash of its last step and the path before it.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, bool, tuple[int, ...]]] = []
        self.nodes: list[tuple[int, int, int]] = []
        self._open = [_Element("", 0, False, False, 0)]
        self._open_tags: Counter = Counter()
        self._text: list[str] = []
        self._own_article = "main" if re.search(r"<main[\s/>]", html, re.IGNORECASE) else "article"
        self.feed(html)
        self.close()
        while len(self._open) > 1:
            self._end_last()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text = []
        if text:
            self.blocks.append((text, self._open[-1].main, tuple(e.path for e in self._open[1:])))

    def _end_last(self) -> None:
        last = self._open[-1]
        if last.tag not in INLINE:
            self._end_block()
        self._open.pop()
        self._open_tags[last.tag] -= 1
        if last.before is not None:
            self._end_named(last)
        if last.tag not in INLINE and not last.outside and len(self.blocks) > last.begin:
            content = 0
            for text, _, _ in self.blocks[last.begin :]:
                content = crc32(text.encode("utf-8", "surrogatepass"), content)
            self.nodes.append((last.path, content, crc32(" ".join(last.layout).encode())))

    def _end_named(self, last: _Element) -> None:
        """Drops what an element named like a menu holds, or puts it after the text before it."""
        if last.named:
            del self.blocks[last.begin :], self.nodes[last.first_node :]
            self._text = last.before
        elif len(self.blocks) == last.begin:
            self._text = last.before + self._text
        else:
            inside, after = self.blocks[last.begin :], self._text
            del self.blocks[last.begin :]
            self._text = last.before
            self._end_block()
            self.blocks += inside
            self._text = after

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        ends, within = _ENDS.get(tag, ((), ()))
        for i in range(len(self._open) - 1, 0, -1) if any(self._open_tags[end] for end in ends) else ():
            if self._open[i].tag in ends:
                while len(self._open) > i:
                    self._end_last()
                break
            if self._open[i].tag in within:
                break
        if tag in VOID:
            if tag in ("br", "hr"):
                self._text.append(" ")
            if tag == "hr":
                self._end_block()
            return
        if tag not in INLINE:
            self._end_block()
        elif tag in ("td", "th"):
            self._text.append(" ")
        own, parent = dict(attrs), self._open[-1]
        names = f"{own.get('class') or ''} {own.get('id') or ''}"
        outside = (
            parent.outside
            or tag in OUTSIDE
            or "hidden" in own
            or (own.get("role") or "").lower() in OUTSIDE_ROLES
        )
        step = tag + "".join(f".{name}" for name in re.sub(r"[0-9]+", "#", names).split())
        parent.layout.append(step)
        new = _Element(tag, _path(parent.path, step), outside, parent.main or tag in MAIN, len(self.blocks))
        self._open.append(new)
        self._open_tags[tag] += 1
        is_named = tag == "form" or tag not in ("html", "body") and not OUTSIDE_NAMES.isdisjoint(names.lower().split())
        if is_named and not outside:
            new.named, new.before, new.first_node = True, self._text, len(self.nodes)
            self._text = []
        if tag == self._own_article and not outside:
            self._own_article = ""
            for element in self._open:
                element.named = False

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self._open) - 1, 0, -1) if self._open_tags[tag] else ():
            if self._open[i].tag == tag:
                while len(self._open) > i:
                    self._end_last()
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].outside:
            self._text.append(data)


def _importance(pages: DataFrame) -> DataFrame:
    """Importance, from 0 to 1, of the nodes of every host's style tree."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter = Counter()
            for host, html in zip(batch["host"], batch["html"]):
                for path, content, layout in _Page(html).nodes:
                    found[host, path, "content", content] += 1
                    found[host, path, "layout", layout] += 1
            rows = [(*key, n) for key, n in found.items()]
            yield pd.DataFrame(rows, columns=["host", "path", "kind", "value", "n"])

    different = pages.select("host", "html", F.xxhash64("html").alias("page")).dropDuplicates(["host", "page"])
    seen = different.select("host", "html").mapInPandas(run, "host string, path long, kind string, value long, n long")
    values = seen.groupBy("host", "path", "kind", "value").agg(F.sum("n").alias("n"))
    entropy = F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")
    kinds = values.groupBy("host", "path", "kind").agg(
        F.sum("n").alias("n"), (entropy / F.log(F.greatest(F.sum("n"), F.lit(2)))).alias("entropy")
    )
    share = F.when(F.col("kind") == "content", GAMMA).otherwise(1 - GAMMA)
    return kinds.groupBy("host", "path").agg(F.max("n").alias("pages"), F.sum(F.col("entropy") * share).alias("importance"))


def main_text(html: str | None, unimportant: frozenset[int] = frozenset()) -> str:
    """The blocks of main text, joined by empty lines.

    If the page marks articles that have text, those are the main text.
    Otherwise it is all text outside of branches that are ``unimportant``.
    """
    blocks = _Page(html or "").blocks
    chosen = [text for text, main, _ in blocks if main]
    return "\n\n".join(chosen or [text for text, _, around in blocks if unimportant.isdisjoint(around)])


def extract_main_text(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_importance: float = 0.2,
    least_pages: int = 10,
) -> DataFrame:
    """Main text of every whole page.

    Returns the id and url columns and ``text``, empty if a page has none; null
    or empty html has none.  Branches below ``least_importance`` go if their host
    has them on ``least_pages`` different pages or more.  Pages without a host share one
    style tree.  Repeated and null ids give one row each.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    chosen = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), F.coalesce(F.col(html_col), F.lit("")).alias("html")
    )
    low = _importance(chosen).where((F.col("importance") < least_importance) & (F.col("pages") >= least_pages))
    low = stored(low.groupBy("host").agg(F.collect_set("path").alias("low")), "unimportant-branches")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(h, frozenset(() if x is None else x)) for h, x in zip(batch["html"], batch["low"])]
            yield pd.DataFrame({"id": batch["id"], "url": batch["url"], "text": texts})

    kind = chosen.schema["id"].dataType.simpleString()
    found = chosen.join(low, "host", "left").select("id", "url", "html", "low").mapInPandas(run, f"id {kind}, url string, text string")
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text")
