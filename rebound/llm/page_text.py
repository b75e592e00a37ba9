"""Extract the main text of web pages by wrapper induction.

Pages of one host are made from one template. Each page is read into a tree of text blocks, and a few
pages of every host are aligned with each other: what nearly all of them share, at the same place and with
the same text, is template, and makes up the host's wrapper. Every page is then aligned with the wrapper of its host.
Blocks that match it are dropped, and those in the slots between them, which vary from page to page, are
the content. Where a page marks its article as such, only slots inside it count; elsewhere, list items
that are nothing but links are a menu.

A wrapper is learned from up to SAMPLE_PAGES different pages of a host, chosen by hash. Pages that mostly
repeat each other would make their own text a template, so only one of them takes part. A host
with fewer than MIN_PAGES such pages has no wrapper, and all blocks of its pages vary.

Defined cases: a NULL or empty page has an empty text; pages without a host have no wrapper; repeated
rows each get the same text; an empty table gives an empty result.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebound.llm.page_tree import ARTICLE, align, blocks, read_page
from rebound.llm.tables import stored

#: Pages of a host that its wrapper is learned from, and how many it takes at least.
SAMPLE_PAGES, MIN_PAGES = 12, 6
#: Share of the sampled pages that must have a block at the same place.
TEMPLATE_SHARE = 0.8
#: Pages with more than this share of text in common are copies of each other.
COPY_SHARE = 0.5
#: Rows handed on at a time.
ROWS = 500


def _length(tree: list) -> int:
    return sum(len(block[1]) for block, _ in blocks(tree))


def induce_wrapper(pages: list[list]) -> list | None:
    """The template that nearly all of these page trees share, as a tree; None if they are too few or share none."""
    different: list[list] = []
    for page in pages:
        if all(_length(align(page, other)[1]) <= COPY_SHARE * min(_length(page), _length(other)) for other in different):
            different.append(page)
    if len(different) < MIN_PAGES:
        return None
    wanted = TEMPLATE_SHARE * len(different)
    best, most = None, 0
    for page in different:
        support = Counter(id(block) for other in different for block, _ in blocks(align(page, other)[1]))
        if (size := sum(n >= wanted for n in support.values())) > most:
            best, most = _only(page, {i for i, n in support.items() if n >= wanted}), size
    return best


def _only(node: list, chosen: set[int]) -> list | None:
    """The tree with no blocks but the chosen ones."""
    if isinstance(node[1], str):
        return node if id(node) in chosen else None
    children = [kept for child in node[1] if (kept := _only(child, chosen))]
    return [node[0], children] if children else None


def content_blocks(page: list, wrapper: list | None) -> list[str]:
    """The texts of a page that stand in the slots of its wrapper."""
    template = {id(block) for block, _ in blocks(align(page, wrapper)[1])} if wrapper else set()
    found = [(block, within) for block, within in blocks(page) if id(block) not in template]
    for label in ARTICLE:
        if any(label in within for _, within in found):
            return [block[1] for block, within in found if label in within]
    return [block[1] for block, _ in found if block[0] != "li links"]


def read_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, host and tree (as JSON) of every page."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                trees = [json.dumps(read_page(html.as_py() or ""), ensure_ascii=False) for html in part.column(3)]
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(trees, pa.string())], ["page_id", "url", "host", "tree"])

    host = F.lower(F.nullif(F.regexp_extract("url", r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1), F.lit("")))
    return pages.select(F.col("page_id").cast("long"), "url", host.alias("host"), "html").mapInArrow(read, "page_id long, url string, host string, tree string")


def host_wrappers(trees: DataFrame) -> DataFrame:
    """host and wrapper (as JSON) of every host whose pages share a template."""
    place = F.row_number().over(Window.partitionBy("host").orderBy("print"))
    prints = trees.where("host IS NOT NULL").select("host", F.xxhash64("tree").alias("print")).distinct()
    chosen = stored(prints.withColumn("place", place).where(F.col("place") <= SAMPLE_PAGES))
    enough = chosen.groupBy("host").agg(F.max("place").alias("n")).where(F.col("n") >= MIN_PAGES).select("host")
    wanted = chosen.join(enough, "host").select("host", "print")
    sample = trees.withColumn("print", F.xxhash64("tree")).join(wanted, ["host", "print"]).groupBy("host", "print").agg(F.min("tree").alias("tree"))

    def induce(sample: pd.DataFrame) -> pd.DataFrame:
        wrapper = induce_wrapper([json.loads(tree) for tree in sample.sort_values("print")["tree"]])
        return pd.DataFrame({"host": sample["host"][:1], "wrapper": [json.dumps(wrapper, ensure_ascii=False)]})[: int(wrapper is not None)]

    return sample.groupBy("host").applyInPandas(induce, "host string, wrapper string")


def extract_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text (blocks joined by line feeds) and n_chars."""
    trees = stored(read_pages(pages))
    wrapped = trees.join(stored(host_wrappers(trees)), "host", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                "\n".join(content_blocks(json.loads(tree.as_py()), json.loads(wrapper.as_py() or "null")))
                for tree, wrapper in zip(batch.column(2), batch.column(3), strict=True)
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    texts = wrapped.select("page_id", "url", "tree", "wrapper").mapInArrow(extract, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
