"""A blocked Bloom filter as a small table, built and probed with column expressions.

Each key sets eight bits inside one 256-bit block. The number of blocks is
bounded, so the filter can be broadcast however many keys it holds; more keys
than it was made for only let more other values through. Callers follow it with an exact join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGS_PER_BLOCK = 4
KEYS_PER_BLOCK = 16
# 2^17 blocks are 4 MB.
MAX_BLOCKS = 1 << 17


def _bits(key: Column) -> list[Column]:
    """Two bits in each long of the key's block."""
    h = F.xxhash64(key, F.lit(1))

    def bit(i: int) -> Column:
        place = F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), place)

    return [bit(2 * i).bitwiseOR(bit(2 * i + 1)) for i in range(LONGS_PER_BLOCK)]


def block_count(n_keys: int, max_blocks: int = MAX_BLOCKS) -> int:
    return min(max_blocks, 1 << max(0, (n_keys // KEYS_PER_BLOCK).bit_length()))


def with_membership(df: DataFrame, column: str, keys: DataFrame, blocks: int, name: str) -> DataFrame:
    """``df`` with the boolean ``name``: false only if the value of ``column`` is not among the first column of ``keys``."""
    key = keys[keys.columns[0]]
    block = lambda value: F.pmod(F.xxhash64(value), F.lit(blocks))
    table = keys.groupBy(block(key).alias("_block")).agg(*[F.bit_or(b).alias(f"_w{i}") for i, b in enumerate(_bits(key))])
    value = F.col(column)
    hit = reduce(lambda a, b: a & b, [F.col(f"_w{i}").bitwiseAND(b) == b for i, b in enumerate(_bits(value))])
    probed = df.withColumn("_block", block(value)).join(F.broadcast(table), "_block", "left")
    return probed.withColumn(name, F.coalesce(hit, F.lit(False))).drop("_block", *[f"_w{i}" for i in range(LONGS_PER_BLOCK)])
