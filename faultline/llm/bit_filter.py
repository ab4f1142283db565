"""A filter of fixed size over 64-bit hashes, built by Spark and asked inside tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2**26 bits in rows of 2**15, 8 MB however many hashes there are.
FILTER_BITS = 26


def filter_bits(hashes: DataFrame, column: str) -> np.ndarray:
    """A bit table of a hash column: false hits are possible, misses are not."""
    bit = F.shiftrightunsigned(F.col(column), 64 - FILTER_BITS)
    rows = (
        hashes.where(F.col(column).isNotNull())
        .groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
        .collect()
    )  # at most 2**11 rows of 4 KB
    table = np.zeros((2 ** (FILTER_BITS - 15) + 1, 2**12), np.uint8)
    for row in rows:
        table[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
    return table.reshape(-1)


def in_filter(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned hashes may be in the table."""
    # Spark numbers the bit groups from 1 for positive values and keeps value 0 in group 0.
    bit = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    place = (bit + 2**15 - 1) // 2**15 * 2**15 + (bit - 1) % 2**15
    return (table[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
