"""Extract the main text of web pages with wrappers learnt from the pages of each host.

The trees of a host's pages are aligned one after another into a wrapper. Text that all pages of a host have in
common is part of its template; the slots whose text varies hold the content. Pages are first aligned within
each task, so that a host with very many pages sends one small wrapper per task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clickscope.llm import tables
from clickscope.llm.batches import text_blocks
from clickscope.llm.page_trees import SEEN, TEXT, Element, PageTree, Shape, align, digest, merge
from clickscope.session import new_work_dir

#: Hosts whose wrappers a task holds at once.
OPEN_HOSTS = 2000
#: Share of a page part's varying text above which the content lies in that part alone.
MAIN_SHARE = 0.8
ARTICLES = ("article", "main")
HEADINGS = ("h1", "h2", "h3", "header", "hgroup")

WRAPPERS = "host string, wrapper string"


def _stored(wrappers: dict[str, Shape]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"host": pa.array([*wrappers], pa.string()),
                                       "wrapper": pa.array([json.dumps(w.dump()) for w in wrappers.values()], pa.string())})


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """One ``wrapper`` per ``host``, from all its pages (``host``, ``html``). Pages without a host teach nothing."""

    def collect(shapes: Iterator[tuple[str, Shape]]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, Shape] = {}
        for host, shape in shapes:
            known = wrappers.pop(host, None)
            wrappers[host] = shape if known is None else merge(known, shape)
            if len(wrappers) > OPEN_HOSTS:
                yield _stored(wrappers)
                wrappers = {}
        yield _stored(wrappers)

    def from_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return collect((host, PageTree(html).root.shape) for rows, texts in text_blocks(batches, "html")
                       for host, html in zip(rows.column("host").to_pylist(), texts))

    def from_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sorted by host: each one is complete when the next one starts.
        current, wrapper = None, None
        for batch in batches:
            done = {}
            for host, stored in zip(*(column.to_pylist() for column in batch.columns)):
                shape = Shape.load(json.loads(stored))
                if host != current and wrapper is not None:
                    done[current] = wrapper
                wrapper = merge(wrapper, shape) if host == current else shape
                current = host
            yield _stored(done)
        if wrapper is not None:
            yield _stored({current: wrapper})

    partial = pages.where("host IS NOT NULL").select("host", "html").mapInArrow(from_pages, WRAPPERS)
    return partial.repartition("host").sortWithinPartitions("host", "wrapper").mapInArrow(from_wrappers, WRAPPERS)


def _template(slot: Shape) -> frozenset[int]:
    """The texts of a slot that belong to the template: on all its pages, of which enough are known to differ."""
    return slot.common if len(slot.seen) == SEEN else frozenset()


def _varying(shape: Shape) -> int:
    """Characters of varying text under a node, menus of links aside."""
    if shape.label != TEXT:
        return sum(map(_varying, shape.kids))
    return 0 if 2 * shape.linked > shape.chars else shape.chars


def main_part(wrapper: Shape) -> list[int]:
    """The way from the root to the node that holds the content, for pages without an article element.

    It goes down as long as one part has nearly all varying text and no heading stands beside it.
    """
    way, node = [], wrapper
    while node.kids and not any(kid.label in HEADINGS or kid.label == TEXT for kid in node.kids):
        sizes = [*map(_varying, node.kids)]
        best = max(range(len(sizes)), key=sizes.__getitem__)
        if sizes[best] <= MAIN_SHARE * sum(sizes) or not all(kid.kids for kid in node.kids[best].kids):
            break
        way.append(best)
        node = node.kids[best]
    return way


@lru_cache(maxsize=OPEN_HOSTS)
def _wrapper(stored: str | None) -> tuple[Shape | None, list[int]]:
    if stored is None:
        return None, []
    wrapper = Shape.load(json.loads(stored))
    return wrapper, main_part(wrapper)


def _texts(block: Element, wrapper: Shape | None, way: list[int], whole: bool) -> Iterator[str]:
    """The texts of a page's block, in page order, but for those that its wrapper knows as template.

    With ``whole`` the block lies in an article that the page marks itself. Elsewhere only the part that
    ``way`` leads to counts, and menus don't.
    """
    places = dict(align([shape for shape, _ in block.runs], wrapper.kids)) if wrapper else {}
    for i, (_, members) in enumerate(block.runs):
        slot = wrapper.kids[places[i]] if i in places else None
        if way and places.get(i) != way[0]:
            continue
        for part in members:
            if isinstance(part, Element):
                yield from _texts(part, slot, way[1:], whole)
            elif slot is None or digest(part) not in _template(slot) and (whole or 2 * slot.linked <= slot.chars):
                yield part


def _articles(block: Element, wrapper: Shape | None) -> Iterator[tuple[Element, Shape | None]]:
    """The outermost article elements of a page with their places in the wrapper."""
    if block.tag in ARTICLES:
        yield block, wrapper
        return
    places = dict(align([shape for shape, _ in block.runs], wrapper.kids)) if wrapper else {}
    for i, (_, members) in enumerate(block.runs):
        for part in members:
            if isinstance(part, Element):
                yield from _articles(part, wrapper.kids[places[i]] if i in places else None)


def main_text(html: str, stored_wrapper: str | None = None) -> str:
    """The article of a page: its blocks in page order with single spaces between all words."""
    page, (wrapper, way) = PageTree(html).root, _wrapper(stored_wrapper)
    articles = [*_articles(page, wrapper)]
    if articles:
        return " ".join(text for article, slot in articles for text in _texts(article, slot, [], True))
    return " ".join(_texts(page, wrapper, way, False))


def extract(pages: DataFrame) -> DataFrame:
    """Each page's ``page_id``, ``url`` and main ``text``, empty if it has none.

    ``pages`` has ``page_id``, ``url`` and ``html``. Null pages count as empty. Pages whose address names no host
    are read without a wrapper. Repeated rows each give a row.
    """
    hosted = pages.select("page_id", "url", "html", F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"))
    # Read back from files the wrappers have a known size, so small ones are broadcast and no page is moved.
    folder = new_work_dir(pages.sparkSession, "wrappers")
    learn_wrappers(hosted).write.parquet(folder)
    wrappers = pages.sparkSession.read.parquet(folder)
    schema = StructType([*hosted.select("page_id", "url").schema, StructField("text", StringType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches, "html"):
            found = [main_text(html, wrapper) for html, wrapper in zip(texts, rows.column("wrapper").to_pylist())]
            yield pa.RecordBatch.from_arrays([rows.column("page_id"), rows.column("url"), pa.array(found, pa.string())],
                                             ["page_id", "url", "text"])

    return hosted.join(wrappers, "host", "left").select("page_id", "url", "html", "wrapper").mapInArrow(read, schema)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every row of ``pages`` and its length in characters."""
    return extract(tables.read(spark, source_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
