"""The main text of web pages, told from the rest by what the pages of a site share.

Each page is split into blocks of text, and each block belongs to a branch of the
page's element tree, named by tags and classes. Merging the pages of one host gives the
site's style tree. A branch is important if its layout or its content differs from page
to page: both are measured as entropy over the site's pages, and branches with little of
either are notices or other furniture and are removed.

Elements also state their purpose. Menus, footers and the like have tags of their own and
are removed on every page. A class, id or role such as "comments" is only a hint, since
wrappers of whole pages carry such words too: the style tree confirms it where the element
differs little from page to page or holds little of the pages' text. Where a page marks its
article, only the article is read, and text directly in it stays, however many pages repeat it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, MapType, StringType, StructField, StructType

from quarry.llm.columns import let
from quarry.session import materialize
from quarry.sources.tables import read_table

MIN_PAGES = 5          # pages of a site from which its branches are judged
MIN_IMPORTANCE = 0.3   # entropy of a branch, as a share of the greatest possible
MIN_MARKED = 0.5       # the same times its share of the text, for elements marked as furniture

MARKED = "!"           # stands before the names of marked elements
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q "
                   "s samp small span strike strong sub sup time tt u var wbr br img".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr".split())   # may lack an end tag
FURNITURE = frozenset("head nav header footer aside script style noscript template iframe "
                      "svg button select textarea object dialog".split())
PURPOSES = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment "
                     "comments cookie cookies consent footer header menu nav navbar navigation "
                     "newsletter notice popup promo related share sidebar social sponsored".split())
ARTICLE = frozenset(["article", "main"])
WHOLE = ARTICLE | {"html", "body"}   # their classes speak of the page, not of a purpose


class _Blocks(HTMLParser):
    """Collects (branch, in the article, text, marked elements around it) of a page's blocks."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, bool, str, tuple[str, ...]]] = []
        # tag, branch, article, removed, marked elements
        self.open: list[tuple[str, str, bool, bool, tuple[str, ...]]] = []
        self.parts: list[str] = []

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        _, branch, article, _, marks = self.open[-1] if self.open else ("", "", False, False, ())
        if text:
            self.blocks.append((branch, article, text, marks))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.flush()
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        purpose = tag not in WHOLE and (
            tag == "form" or not PURPOSES.isdisjoint(re.split(r"[^a-z]+", named)))
        if tag in VOID or (tag in INLINE | LEAVES and not purpose):
            return
        _, branch, article, removed, marks = self.open[-1] if self.open else ("", "", False, False, ())
        if tag in ARTICLE and not article:
            removed, marks = False, ()                        # a menu before it was never closed
        classes = ".".join(sorted((dict(attrs).get("class") or "").split()))
        branch = f"{branch}/{tag}.{classes}"
        if purpose and tag not in INLINE:
            marks = (*marks, f"{MARKED}{branch}#{dict(attrs).get('id') or ''}")
        self.open.append((tag, branch, article or tag in ARTICLE,
                          removed or tag in FURNITURE or (purpose and tag in INLINE), marks))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip <![...]> up to the next >, as browsers do."""
        return self.rawdata.find(">", i) + 1 or -1

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][3]):
            self.parts.append(data)


def _parsed(html: str | None) -> list[tuple[str, bool, str, tuple[str, ...]]]:
    """Blocks of a page's article, or of the whole page if it marks none."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return [b for b in parser.blocks if b[1]] or parser.blocks


def _shares(blocks: list[tuple[str, bool, str, tuple[str, ...]]]) -> dict[str, float]:
    """Share of the text that each marked element holds."""
    total, held = sum(len(b[2]) for b in blocks), Counter()
    for _, _, text, marks in blocks:
        for mark in set(marks):
            held[mark] += len(text)
    return {mark: n / total for mark, n in held.items()}


def page_blocks(html: str | None) -> list[tuple[str, bool, str]]:
    """(branch, in the article, text) of one page's blocks, judged without other pages."""
    blocks = _parsed(html)
    shares = _shares(blocks)
    return [b[:3] for b in blocks if all(shares[mark] >= MIN_MARKED for mark in b[3])]


@F.pandas_udf(StructType([
    StructField("blocks", ArrayType(StructType([
        StructField("parts", ArrayType(StringType())), StructField("text", StringType())]))),
    StructField("shares", MapType(StringType(), DoubleType()))]))
def _split(pages: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in pages:
        parsed = [_parsed(page) for page in batch]
        yield pd.DataFrame({
            "blocks": [[{"parts": [*([] if b.rsplit("/", 1)[-1].split(".")[0] in ARTICLE else [b]), *marks],
                         "text": t} for b, _, t, marks in blocks] for blocks in parsed],
            "shares": [_shares(blocks) for blocks in parsed]})


def _entropy(seen: DataFrame, of: str) -> DataFrame:
    """Entropy of ``of`` over the pages of each (host, branch), from 0 to 1."""
    counts = seen.groupBy("host", "branch", of).agg(F.count(F.lit(1)).alias("n"))
    total, spread = F.sum("n"), F.sum(F.col("n") * F.log("n"))
    return counts.groupBy("host", "branch").agg(
        total.alias("pages"),
        F.when(total > 1, (F.log(total) - spread / total) / F.log(total)).otherwise(1.0).alias(of))


def unimportant_branches(pages: DataFrame) -> DataFrame:
    """(host, dull) of each site's style tree: the parts that carry no content of their own.

    ``pages`` has host, blocks and shares. A part is a branch or a marked element and
    counts once a page: its content is all its text there, its layout the number of its blocks.
    """
    def of_part(name):
        return F.filter("blocks", lambda x: F.array_contains(x.parts, name))
    each = materialize(pages.select("host", "shares", F.explode(F.transform(
        F.array_distinct(F.flatten("blocks.parts")), lambda b: let(of_part(b), lambda own: F.struct(
            b.alias("branch"), F.xxhash64(own.text).alias("content"),
            F.size(own).alias("layout"))))).alias("x"))
        .select("host", "x.*", F.element_at("shares", F.col("x.branch")).alias("share")), "parts")
    both = (_entropy(each, "content").join(_entropy(each, "layout").drop("pages"), ["host", "branch"])
            .join(each.groupBy("host", "branch").agg(F.avg("share").alias("share")), ["host", "branch"]))
    differs = F.when(F.col("pages") >= MIN_PAGES, F.greatest("content", "layout")).otherwise(1.0)
    return (both.where(F.when(F.col("share").isNull(), differs < MIN_IMPORTANCE)
                       .otherwise(differs * F.col("share") < MIN_MARKED))
            .groupBy("host").agg(F.collect_set("branch").alias("dull")))


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    Character references are decoded, white space within a block becomes one space and
    blocks are joined by line feeds. A null or empty page gives an empty text. Pages
    without a host form one site.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"//([^/:?#]+)", 1)), F.lit(""))
    split = materialize(pages.select("page_id", "url", host.alias("host"), _split("html").alias("x"))
                        .select("page_id", "url", "host", "x.*"), "blocks")
    joined = split.join(unimportant_branches(split), "host", "left")
    dull = F.coalesce("dull", F.array().cast("array<string>"))
    chosen = F.filter("blocks", lambda x: ~F.arrays_overlap(x.parts, dull))
    return joined.select("page_id", "url", F.array_join(chosen.text, "\n").alias("text"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = main_text(read_table(spark, base_dir, "pages", ["page_id", "url", "html"]))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
