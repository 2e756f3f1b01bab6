"""Extract the main text of web pages.

The text streams of all pages of a host are searched for long strings that stand on
different pages, as a suffix array over all of them would show.  Strings on a large
share of the host's pages are boilerplate.  A quote or an article that a few pages
share stays.

Markup helps where it is certain.  Elements made for menus, forms or footers go at once,
and the text inside an article or main element is safe from the comparison, since
other pages may carry the same article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlight.llm.repeated_spans import bucket_ids, content_key, repeated_spans
from pathlight.llm.text import read
from pathlight.llm.url_filter import url_host
from pathlight.session import StepTables, checkpoint, run_dir

#: Bytes of text that make a string boilerplate if it stands on more than this share of a host's pages.
REPEATED_BYTES = 48
REPEATED_SHARE = 0.2
ANCHOR_BYTES = 16

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.DOTALL
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is plain characters up to their end tag.
_RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr br img".split()
)
#: Elements that hold no main text.
_ASIDE = frozenset(
    "head nav header footer aside form script style noscript template iframe svg math canvas object audio video button select "
    "textarea dialog menu title".split()
)
_ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar form".split())
#: Class names and ids of such parts where the element itself does not tell.
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner menu nav navbar navigation breadcrumb "
    "breadcrumbs sidebar header footer masthead cookie cookies consent gdpr notice notices newsletter subscribe signup login share "
    "sharing social related recommended popup modal comment comments disqus replies respond".split()
)
#: Start tags that end an open element of the kinds given.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_KEEPS_OPEN = frozenset("article section div ul ol dl table td th body main blockquote aside nav header footer form".split())


def _role(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element holds no main text, and whether it marks the main text."""
    if tag in _ASIDE:
        return True, False
    marks = tag in ("article", "main")
    if not attributes.strip():
        return False, marks
    found = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(attributes)}
    role = found.get("role", "").lower()
    if "hidden" in found or role in _ASIDE_ROLES:
        return True, False
    if marks or role == "main" or tag in ("body", "html"):
        return False, marks or role == "main"
    return not _ASIDE_NAMES.isdisjoint(f"{found.get('class', '')} {found.get('id', '')}".lower().split()), False


def text_blocks(page: str) -> list[tuple[str, bool]]:
    """The blocks of text of a page in order, each with whether it stands in a marked article.

    Markup and elements that are certainly not main text are left out.  An article inside
    an article is a reader's comment.
    """
    blocks: list[tuple[str, bool]] = []
    words: list[str] = []
    stack: list[tuple[str, bool, bool, bool]] = []  # tag, and the three flags below as they were before it
    wanted, in_article, marked, at = True, False, False, 0

    def close_block() -> None:
        if text := " ".join(html.unescape("".join(words)).split()):
            blocks.append((text, marked))
        words.clear()

    while at < len(page):
        tag = _TAG.search(page, at)
        if wanted:
            words.append(page[at : tag.start() if tag else len(page)])
        if tag is None:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name == "br" and wanted:
            words.append(" ")
        if name not in _INLINE:
            close_block()
        if tag[1]:
            if any(opened[0] == name for opened in stack):
                while True:
                    closed, wanted, in_article, marked = stack.pop()
                    if closed == name:
                        break
            continue
        if name in _VOID or tag[3].endswith("/") and name in ("path", "rect", "circle"):
            continue
        if name in _RAW:
            end = re.compile(rf"</{name}[\s/>]", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
        ends = _ENDS.get(name, {"p"} if name not in _INLINE else set())
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth][0] in ends:
                _, wanted, in_article, marked = stack[depth]
                del stack[depth:]
                break
            if stack[depth][0] in _KEEPS_OPEN:
                break
        stack.append((name, wanted, in_article, marked))
        aside, marks = _role(name, tag[3])
        if aside or name == "article" and in_article:
            wanted = False
        marked = marked or marks
        in_article = in_article or name == "article"
    close_block()
    return blocks


def _word_strings(length: int):
    """Task that lists the repeated strings of a text that begin or end with a word.

    They cover all whole words that repeated strings of any start cover.  ``a`` and
    ``b`` identify a string, and ``fresh`` is 1 where it stands in the text first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = batch.column("text").cast(pa.large_binary()), batch.column("spans")
            for row in range(len(batch)):
                data = np.frombuffer(texts[row].as_buffer(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                low, count, _ = (c.to_numpy() for c in found[row].values.flatten())
                np.add.at(edges, low, 1)
                np.add.at(edges, low + count, -1)
                blank = np.concatenate([[True], (data == 32) | (data == 10), [True]])
                begins, ends = blank[:-2] & ~blank[1:-1], ~blank[1:-1] & blank[2:]
                at = np.flatnonzero((np.cumsum(edges)[: len(data) - length + 1] > 0) & (begins[: len(data) - length + 1] | ends[length - 1 :]))
                ids, size = bucket_ids(data, length, 0)
                a, b = ids[at].view(np.int64), ids[at + length - size].view(np.int64)
                fresh = np.zeros(len(at), np.int64)
                fresh[np.unique(np.stack([a, b]), axis=1, return_index=True)[1]] = 1
                keys = {k: pa.array(np.full(len(at), batch.column(k)[row].as_py(), np.int64)) for k in ("k1", "k2", "scope")}
                yield pa.record_batch(keys | {"low": pa.array(at), "a": pa.array(a), "b": pa.array(b), "fresh": pa.array(fresh)})

    return run


def _unique_runs(length: int):
    """Task that drops the words that repeated strings cover as a whole; lines may become empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                data = text.encode()
                edges = np.zeros(len(data) + 1, np.int64)
                for span in spans:
                    edges[span["low"]] += 1
                    edges[span["low"] + span["windows"] - 1 + length] -= 1
                unique = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) == 0)])
                lines = []
                for line in re.finditer(rb"[^\n]+", data):
                    words = [w[0] for w in re.finditer(rb"[^ ]+", line[0]) if unique[line.start() + w.end()] > unique[line.start() + w.start()]]
                    lines.append(b" ".join(words).decode())
                kept.append("\n".join(lines))
            yield pa.record_batch({"k1": batch.column("k1"), "k2": batch.column("k2"), "unique": pa.array(kept, pa.string())})

    return run


def _unique_text(pages: DataFrame) -> DataFrame:
    """``k1, k2, unique`` for texts that lose strings on more than ``REPEATED_SHARE`` of their host's pages.

    ``pages`` holds ``scope`` for the host, ``text``, and ``k1, k2`` for both together; equal pages count once.
    """
    with StepTables(pages.sparkSession) as tables:
        texts = tables.store(repeated_spans(pages, tables, REPEATED_BYTES, ANCHOR_BYTES, within="scope"))
        strings = tables.store(texts.mapInArrow(_word_strings(REPEATED_BYTES), "k1 long, k2 long, scope long, low long, a long, b long, fresh long"))
        totals = pages.select("scope", "k1", "k2").distinct().groupBy("scope").agg(F.count("*").alias("total"))
        common = tables.store(
            strings.groupBy("scope", "a", "b").agg(F.sum("fresh").alias("n")).join(totals, "scope")
            .where((F.col("n") > 1) & (F.col("n") > F.col("total") * REPEATED_SHARE)).select("scope", "a", "b")
        )
        covered = strings.join(common, ["scope", "a", "b"]).groupBy("k1", "k2").agg(
            F.collect_list(F.struct("low", F.lit(1).alias("windows"))).alias("spans")
        )
        spans = texts.select("k1", "k2", "text").join(covered, ["k1", "k2"])
        return checkpoint(spans.mapInArrow(_unique_runs(REPEATED_BYTES), "k1 long, k2 long, unique string"))


def _parsed(pages: DataFrame) -> DataFrame:
    """Every page's blocks, ``marked`` or not, and its text outside marked articles; written once, since both are read again."""
    spark = pages.sparkSession

    @F.arrow_udf("array<struct<text: string, marked: boolean>>")
    def blocks(column: pa.Array) -> pa.Array:
        found = [[{"text": t, "marked": m} for t, m in text_blocks(page.as_py() or "")] for page in column]
        return pa.array(found, pa.list_(pa.struct([("text", pa.string()), ("marked", pa.bool_())])))

    path = run_dir(spark, "main_text")
    pages.select("page_id", "url", blocks.asNondeterministic()("html").alias("blocks")).write.parquet(path)
    loose = F.transform(F.filter("blocks", lambda b: ~b["marked"]), lambda b: b["text"])
    return spark.read.parquet(path).withColumn("text", F.array_join(loose, "\n"))


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``.

    ``pages`` needs ``page_id``, ``url`` and ``html``.  Blocks are joined by a line
    feed and hold single spaces only.  A null or empty page has an empty text.
    Repeated rows are treated alike, and an empty table gives no rows.  Other columns
    of ``pages`` are not read, whatever their names.
    """
    parsed = _parsed(pages)
    whole = F.array_join(F.transform("blocks", lambda b: b["text"]), "\n")
    loose = parsed.where("text != ''").withColumn("scope", F.xxhash64(url_host(F.col("url"))))
    loose = loose.withColumns(content_key(F.concat(F.col("scope"), F.lit(" "), F.col("text"))))
    unique = _unique_text(loose.select("scope", "k1", "k2", "text"))
    lines = F.split("unique", "\n")
    # How many blocks outside articles come before each block tells its line in the compared text.
    line = lambda i: F.size(F.filter(F.slice("blocks", 1, i), lambda b: ~b["marked"]))
    rest = F.filter(F.transform("blocks", lambda b, i: F.when(b["marked"], b["text"]).otherwise(F.get(lines, line(i)))), lambda t: t != "")
    compared = loose.join(unique, ["k1", "k2"], "left").select(
        "page_id", "url", F.when(F.col("unique").isNull(), whole).otherwise(F.array_join(rest, "\n")).alias("text")
    )
    texts = parsed.where("text = ''").select("page_id", "url", whole.alias("text")).unionByName(compared)
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main texts of all ``pages``."""
    return main_text(read(spark, folder, "pages"))
