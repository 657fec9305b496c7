"""A set of hashes as a bitmap of fixed size, built by Spark and small enough for every task.

Membership never misses: a hash that was put in is found. Others may be found too, more often the
fuller the bitmap is, so a later exact step has to settle what passes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bitmap(cells: DataFrame, column: str, n_bits: int) -> np.ndarray:
    """The cells (0 to 2**n_bits - 1) of a column as packed bits: at most 2**n_bits / 8 bytes."""
    words = (cells.groupBy(F.shiftright(column, 6).alias("word"))
             .agg(F.expr(f"bit_or(shiftleft(1L, cast({column} & 63 as int)))").alias("bits")).toArrow())
    out = np.zeros(max(1, (1 << n_bits) >> 6), np.uint64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out


def cell_of(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """The cell of each unsigned 64-bit hash: its first n_bits bits."""
    return (hashes >> np.uint64(64 - n_bits)).astype(np.int64)


def contains(bits: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Whether each cell is set."""
    return (bits[cells >> 6] >> (cells & 63).astype(np.uint64)) & np.uint64(1) > 0
