"""Joining heavy rows with a table that concerns few of them, without shuffling the others.

A Bloom filter of that table's keys sorts the rows out where they lie. It has a bounded size, so a table with very
many keys lets more rows through to the join, but never changes the result.
"""

from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    get,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from stocktally.llm.bloom import NUM_HASHES, required_blocks
from stocktally.operators.joins import union_all

BITS_PER_KEY = 16
MAX_FILTER_BYTES = 32 * 2**20


def bloom_filter_join(
    rows: DataFrame,
    other: DataFrame,
    key: str,
    how: Literal["inner", "left", "left_anti"],
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """The same as ``rows.join(other, key, how)``. Both are read more than once, so they should be stored tables."""
    suspect = _build_bloom_predicate(other, key, max_filter_bytes)
    joined = rows.filter(suspect).join(other, key, how)
    return joined if how == "inner" else union_all([joined, rows.filter(~suspect)])


def _build_bloom_predicate(table: DataFrame, key: str, max_bytes: int) -> Column:
    """Build a blocked Bloom filter of the table's keys, and return a built-in expression that probes it."""
    blocks = max(min(required_blocks(table.count(), BITS_PER_KEY), max_bytes // 8), 1)
    hashed = xxhash64(col(key).cast("string"))
    block = pmod(xxhash64(hashed), lit(blocks)).cast("int")
    distances = (
        shiftright(hashed, 6 * probe).bitwiseAND(63).cast("int")
        for probe in range(NUM_HASHES)
    )
    mask = lit(0)
    for distance in distances:
        mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), distance))

    # At most one row per block, however many keys there are.
    filled = table.groupBy(block).agg(bit_or(mask)).toArrow()
    bits = np.zeros(blocks, np.int64)
    bits[filled[0].to_numpy()] = filled[1].to_numpy()
    shared_bits = table.sparkSession.createDataFrame(
        pa.table({"bits": [bits]})
    ).scalar()
    return get(shared_bits, block).bitwiseAND(mask) == mask
