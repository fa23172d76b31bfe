"""Joins of wide rows with the few keys that concern them.

A join on a key moves all rows of both sides between tasks, whole texts included, although
most of them often match nothing. Here a table of bits, set for the keys looked for, is sent to all
tasks first. Rows whose bit is not set match nothing and stay where they are; only the others are
joined. Keys may share a bit, so the join still decides. The table has at most ``BLOCKS`` rows
however many keys there are. The more keys, the fewer rows it spares, and no result depends on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.texts import free_name

#: Rows of the table, of 64 bits each.
_BLOCK_BITS = 18
BLOCKS = 1 << _BLOCK_BITS


def _place(keys: Sequence[Column]) -> tuple[Column, Column]:
    """The block of a key and its bit in there."""
    code = F.xxhash64(*keys)
    return F.shiftrightunsigned(code, 64 - _BLOCK_BITS), code.bitwiseAND(F.lit(63)).cast("int")


def _parted(rows: DataFrame, keys: Sequence[str], few: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that may have their ``keys`` among those of ``few``, and those that have not."""
    block, bits = free_name(rows, "block"), free_name(rows, "bits")
    at, bit = _place([F.col(k) for k in keys])
    table = few.select(at.alias(block), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias(bits)).groupBy(block).agg(
        F.bit_or(bits).alias(bits)
    )
    at, bit = _place([F.col(k).cast(few.schema[k].dataType) for k in keys])
    looked_up = rows.withColumn(block, at).join(F.broadcast(table), block, "left")
    is_set = F.coalesce(F.getbit(bits, bit) == 1, F.lit(False))
    return looked_up.where(is_set).select(*rows.columns), looked_up.where(~is_set).select(*rows.columns)


def may_match(rows: DataFrame, keys: Sequence[str], few: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``keys`` are not in ``few``, to be joined with it."""
    return _parted(rows, keys, few)[0]


def without_keys(rows: DataFrame, key: str, few: DataFrame) -> DataFrame:
    """``rows`` whose ``key`` is not in ``few``; those without a key stay."""
    near, far = _parted(rows, [key], few)
    return near.join(few.select(key), key, "left_anti").select(*rows.columns).unionAll(far)


def with_matches(rows: DataFrame, key: str, few: DataFrame) -> DataFrame:
    """All ``rows`` with the other columns of ``few``, NULL where it lacks their ``key``."""
    near, far = _parted(rows, [key], few)
    added = [f for f in few.schema.fields if f.name != key]
    return near.join(few, key, "left").select(*rows.columns, *[f.name for f in added]).unionAll(
        far.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in added])
    )
