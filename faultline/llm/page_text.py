"""Extracting the main text of web pages by comparing neighbours of a site.

Pages of one host whose paths are close tend to come from one template.  Lines
that such a pair shares in the same order belong to the template and are
deleted.  What a page marks as its article stays, though a neighbour may carry
the same article, and what it marks as a menu, advert or the like goes, though
no neighbour may share it.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.page_lines import page_lines
from faultline.llm.scratch import Scratch

_SCHEMA = "page_id long, url string, lines array<string>, places array<int>, open array<long>, template binary"


def read_pages(pages: DataFrame) -> DataFrame:
    """Return (page_id, url, lines, places, open, template) of every page.

    `open` are the hashes of lines that the page doesn't mark as its article,
    `places` their numbers, and `template` a digest of all of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, places, opened, templates = [], [], [], []
            for html in batch.column(2):
                lines = page_lines(html.as_py())
                own = [k for k, line in enumerate(lines) if not line.in_article]
                digests = [hashlib.blake2b(lines[k].text.encode("utf-8", "surrogatepass"), digest_size=8).digest() for k in own]
                texts.append([line.text for line in lines])
                places.append(own)
                opened.append([int.from_bytes(d, "little", signed=True) for d in digests])
                templates.append(hashlib.blake2b(b"".join(digests), digest_size=16).digest() if own else None)
            columns = [pa.array(texts, pa.list_(pa.string())), pa.array(places, pa.list_(pa.int32())), pa.array(opened, pa.list_(pa.int64())), pa.array(templates, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names)

    names = [c.split()[0] for c in _SCHEMA.split(", ")]
    return pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html")).mapInArrow(run, _SCHEMA)


def shared_places(own: list[int], other: list[int]) -> list[int]:
    """Which lines of `own` belong to the longest common subsequence with `other`.

    The n-th copy of a line is compared with the n-th copy there, so that the
    work grows with the number of lines and not with its square.
    """

    def numbered(lines: list[int]) -> Iterator[tuple[int, int]]:
        seen: Counter[int] = Counter()
        for line in lines:
            yield line, seen[line]
            seen[line] += 1

    there = {line: place for place, line in enumerate(numbered(other))}
    common = [(k, there[line]) for k, line in enumerate(numbered(own)) if line in there]
    # The longest rising sequence of places: the least last place for every length, and each line's predecessor.
    lasts: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for number, (_, place) in enumerate(common):
        length = bisect_left(lasts, place)
        before.append(ends[length - 1] if length else -1)
        lasts[length : length + 1] = [place]
        ends[length : length + 1] = [number]
    found = []
    at = ends[-1] if ends else -1
    while at >= 0:
        found.append(common[at][0])
        at = before[at]
    return found[::-1]


def template_lines(read: DataFrame, scratch: Scratch) -> DataFrame:
    """Return (host, template, shared): the numbers among a template's lines that its nearest neighbour shares.

    `read` has host, path, open and template.  Pages of a host with the same
    lines are one, so copies never delete each other.  All pages are put in one
    order by host and path and numbered; a page's neighbours stand next to it.
    """
    kinds = read.where("template is not null and host is not null").groupBy("host", "template")
    kinds = kinds.agg(F.min("path").alias("path"), F.first("open").alias("open"))
    rows = scratch.write(kinds.orderBy("host", "path", "template").withColumn("at", F.monotonically_increasing_id()))
    # The upper bits of `at` name the sorted partition, the lower ones count its rows.
    partition, within = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    sizes = sorted(rows.groupBy(partition.alias("part")).count().collect())  # one row for each partition
    offsets, total = [], 0
    for part, size in sizes:
        offsets.append((part, total))
        total += size
    first = read.sparkSession.createDataFrame(offsets, "part long, first long")
    place = (F.col("first") + within).alias("at")
    numbered = scratch.write(rows.withColumn("part", partition).join(first, "part").select("host", "path", "template", "open", place))
    other = numbered.select("host", F.struct("path", "open").alias("other"), F.explode(F.array(F.col("at") - 1, F.col("at") + 1)).alias("at"))
    pairs = numbered.join(other, ["at", "host"]).groupBy("host", "template")
    pairs = pairs.agg(F.first("path").alias("path"), F.first("open").alias("open"), F.collect_list("other").alias("others"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = []
            for path, own, others in zip(*(batch.column(k).to_pylist() for k in (2, 3, 4))):
                nearest = min(others, key=lambda o: (-len(commonprefix([path, o["path"]])), o["path"], o["open"]))
                shared.append(shared_places(own, nearest["open"]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(shared, pa.list_(pa.int32()))], ["host", "template", "shared"])

    return pairs.mapInArrow(run, "host string, template binary, shared array<int>")


def extract_text(pages: DataFrame) -> DataFrame:
    """Return page_id, url and text of every page: its lines joined by blank lines, empty if there are none.

    Pages without a URL, and those that are alone on their host, are compared
    with none.  A null page has no text.  Repeated rows are kept.
    """
    scratch = Scratch(pages.sparkSession, "pages")
    address = r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)([^?#]*)"
    host, path = (F.regexp_extract("url", address, k) for k in (1, 2))
    read = scratch.write(read_pages(pages).withColumns({"host": F.lower(host), "path": path}))
    joined = read.join(template_lines(read, scratch), ["host", "template"], "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for lines, places, shared in zip(*(batch.column(k).to_pylist() for k in (2, 3, 4))):
                gone = {places[k] for k in shared or ()}
                texts.append("\n\n".join(line for k, line in enumerate(lines) if k not in gone))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return joined.select("page_id", "url", "lines", "places", "shared").mapInArrow(run, "page_id long, url string, text string")
