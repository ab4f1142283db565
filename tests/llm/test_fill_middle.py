"""Boundary sets against plain arrays, and rearranged texts against their originals."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.llm import fill_middle
from faultline.llm.boundaries import Bitmap, BoundarySet, Runs, SortedArray


def test_every_rank_is_found_in_every_kind_of_container():
    rng = np.random.default_rng(1)
    parts = [np.arange(100, 30_000), 65_536 + np.sort(rng.choice(65_536, 9000, replace=False)), 3 * 65_536 + np.array([0, 7, 65_535]), [10**9]]
    positions = np.concatenate(parts)
    found = BoundarySet(positions)
    assert [type(c) for c in found.containers] == [Runs, Bitmap, SortedArray, SortedArray]
    ranks = [*range(0, len(positions), 97), len(positions) - 1]
    assert [found.select(k) for k in ranks] == positions[ranks].tolist()
    with pytest.raises(IndexError):
        found.select(len(positions))
    assert len(BoundarySet(np.zeros(0, np.int64))) == 0


def plain_form(doc_id, text, units):
    draws = [int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 50:
        return "plain", None, None, text
    low, high = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if draws[3] % 100 < 80:
        return "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit, pattern", [("word", r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"), ("character", r"(?s).")])
def test_texts_are_cut_at_their_units_and_can_be_rebuilt(spark, unit, pattern):
    rng = random.Random(3)
    texts = [None, "", " ", " \n", "one", "one ", " ein Wörtchen 中文 😀\t", "a <P> b", "<<S", "> <M", "x" * 70_000, "a b " * 50_000]
    texts += ["".join(rng.choice(["a", "ü", " ", "\n", "😀", "<", ">", "S", " "]) for _ in range(rng.randrange(30))) for _ in range(300)]
    rows = [(k, t, "own") for k, t in enumerate(texts)] * 2
    made = fill_middle.rearrange(spark.createDataFrame(rows, "doc_id long, text string, form string"), unit=unit)
    found = made.withColumn("restored", fill_middle.restore(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows) and {r["form"] for r in found} == {"plain", "psm", "spm"}
    for r in found:
        text = texts[r["doc_id"]] or ""
        units = re.findall(pattern, text)
        assert (r["n"], r["restored"]) == (len(units), text)
        assert (r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == plain_form(r["doc_id"], text, units)


def test_rows_without_an_id_and_no_rows(spark):
    made = fill_middle.rearrange(spark.createDataFrame([(None, "a b"), (None, None)], "doc_id long, text string")).collect()
    assert [r["n"] for r in made] == [2, 0]
    assert fill_middle.rearrange(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
