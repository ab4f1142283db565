"""Removing boilerplate lines: lines that stand on many different sites.

A line's spread is the number of distinct sites it occurs on.  One HyperLogLog
sketch per line, merged by aggregation, estimates all spreads at once; lines
whose estimate is near the threshold are counted exactly.  Clean prose may
repeat a short line by chance, but not a long one, so few sites are enough for
long lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.scratch import Scratch

SKETCH_LG = 12
#: Three standard errors of a sketch with 2**12 registers.
MARGIN = 3 * 1.04 / 2 ** (SKETCH_LG / 2)

#: From so many characters on (about 50 words) a line is long.
LONG = 300

LINE = ["line_a", "line_b"]
ROW = ["row_a", "row_b"]


def _key(names: list[str], *values: Column) -> list[Column]:
    """Two hashes that together name a value (96 bits)."""
    return [F.xxhash64(*values).alias(names[0]), F.hash(*values).alias(names[1])]


def _lines(docs: DataFrame, site: str) -> DataFrame:
    lines = docs.select(F.col(site).alias("site"), *_key(ROW, F.col("doc_id"), F.col("text")), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    line = F.trim("line")
    return lines.where(line != "").select("site", *ROW, "place", (F.length(line) >= LONG).alias("long"), *_key(LINE, line))


def widespread_lines(docs: DataFrame, min_sites: int, min_sites_long: int, site: str = "source") -> DataFrame:
    """Return the keys of all lines found on at least `min_sites` distinct sites, or `min_sites_long` if they are long."""
    lines = _lines(docs, site).where("site is not null")
    least = F.when(F.col("long"), min_sites_long).otherwise(min_sites)
    spread = F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_LG)).alias("sites")
    estimated = Scratch(docs.sparkSession, "lines").write(
        lines.groupBy(*LINE, "long").agg(spread).where(F.col("sites") >= F.floor(least * (1 - MARGIN)))
    )
    sure = F.col("sites") > F.ceil(least * (1 + MARGIN))
    counted = lines.join(estimated.where(~sure).select(*LINE), LINE).groupBy(*LINE, "long").agg(F.count_distinct("site").alias("sites"))
    return estimated.where(sure).unionByName(counted.where(F.col("sites") >= least)).select(*LINE)


def remove_boilerplate(docs: DataFrame, min_sites: int = 10, min_sites_long: int = 3, site: str = "source") -> DataFrame:
    """Return all rows with boilerplate lines cut from `text`, and `removed_lines`, how many.

    A document that consists of nothing but such lines keeps them all: it is
    itself a copy of something widespread, which is for a near-duplicate step
    to judge.  Lines are compared without the white space
    around them; blank lines stay.  Null texts stay null, and rows without a
    site do not count towards a line's spread.  Other columns are kept;
    repeated rows are treated alike.
    """
    scratch = Scratch(docs.sparkSession, "boilerplate")
    known = scratch.write(widespread_lines(docs, min_sites, min_sites_long, site))
    cuts = _lines(docs, site).join(known, LINE).groupBy(*ROW).agg(F.collect_set("place").alias("cut_places"))
    # The document stands in one column, so that its own names can't clash.
    rows = docs.select(F.struct(*docs.columns).alias("doc"), *_key(ROW, F.col("doc_id"), F.col("text")))
    joined = rows.join(scratch.write(cuts), ROW, "left")
    text = F.col("doc")["text"]

    def without_cuts(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "cut_places")
        return F.array_join(F.transform(left, lambda place: F.get(lines, place)), "\n")

    # As an element of an array the lines are split once, not for each place.
    cut = F.when(F.col("cut_places").isNotNull(), F.transform(F.array(F.split(text, "\n")), without_cuts)[0])
    allowed = F.translate(cut, "\n ", "") != ""
    removed = F.when(allowed, F.size("cut_places")).otherwise(0)
    done = joined.select("doc", F.when(allowed, cut).otherwise(text).alias("kept_text"), removed.alias("removed"))
    columns = [(F.col("kept_text") if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns if c != "removed_lines"]
    return done.select(*columns, F.col("removed").alias("removed_lines"))
