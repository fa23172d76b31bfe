"""Order-dependent counting that stays balanced under skew.

The workflows handle requests "one at a time, in order": a booking is refused
once earlier admissions fill its slot, a machine goes to the k-th firing of a
branch, new rows take consecutive ids. In set form each of these needs, for
every row, the number (or weight) of earlier rows that share its key.

``Window.partitionBy(key)`` would compute that, but it sends every row of a
key to one task, and a single slot, class or branch may hold a third of all
rows. ``count_before`` instead:

1. range-partitions and sorts the rows by (key, order), so a hot key is split into
   contiguous slices across many tasks and every task gets a similar share;
2. goes through each slice once and adds up the weight of the rows of the same key before
   each row. This is done on Arrow batches: a window would deal all rows out a second time;
3. takes the first and last row of each slice - a table bounded by the number of
   partitions, so it is safe to broadcast - and derives how much weight of its first key
   came from the slices before it;
4. adds that carry to the rows of the slice's first key.

The sliced rows are read twice (for their ends and for the result), so they
are written once to the checkpoint folder: both reads then see the same
slices, and a lost executor does not force the range shuffle to be redone.
The result is exact and does not depend on how the input was partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from turnstile.sources.workspace import materialize

_PART, _KEY, _W, _LOCAL, _END = "_cb_part", "_cb_key", "_cb_w", "_cb_local", "_cb_end"
_FIRST, _LAST, _TAIL, _RUN, _CARRY = "_cb_first", "_cb_last", "_cb_tail", "_cb_run", "_cb_carry"


def _changes(column: pa.Array) -> np.ndarray:
    """Whether each value but the first differs from the one before."""
    here, previous = column[1:], column[:-1]
    one_null = pc.xor(pc.is_null(here), pc.is_null(previous))
    return pc.coalesce(pc.not_equal(here, previous), one_null).to_numpy(zero_copy_only=False)


def _starts(batch: pa.RecordBatch, keys: Sequence[str], last_key: list | None) -> tuple[np.ndarray, list]:
    """Which rows have another key than the row before, and the key of the last one."""
    columns = [batch.column(k) for k in keys]
    starts = np.zeros(batch.num_rows, bool)
    starts[0] = [c[0].as_py() for c in columns] != last_key
    for column in columns:
        starts[1:] |= _changes(column)
    return starts, [c[-1].as_py() for c in columns]


def _without_copies(batches: Iterator[pa.RecordBatch], columns: Sequence[str]) -> Iterator[pa.RecordBatch]:
    last = None
    for batch in batches:
        if batch.num_rows:
            first, last = _starts(batch, columns, last)
            yield batch.filter(pa.array(first))


def _running_sum(batches: Iterator[pa.RecordBatch], keys: Sequence[str], weight: str, name: str) -> Iterator[pa.RecordBatch]:
    last_key, total, at_key = None, 0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        weights = batch.column(weight).to_numpy()
        before = total + np.cumsum(weights) - weights
        starts, last_key = _starts(batch, keys, last_key)
        # What had been added up where the key of each row starts.
        at_start = np.concatenate(([at_key], before[starts]))[np.cumsum(starts)]
        total, at_key = before[-1] + weights[-1], at_start[-1]
        yield batch.append_column(name, pa.array(before - at_start, pa.int64()))


def _mark_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks the first and the last row of a slice."""
    ends = lambda batch, first, last: batch.append_column(_END, pa.array([first, *[False] * (batch.num_rows - 2), last][-batch.num_rows:]))
    waiting, first = None, True
    for batch in batches:
        if waiting is not None:
            yield ends(waiting, first, first and waiting.num_rows == 1)
            first = False
        waiting = batch
    if waiting is not None:
        yield ends(waiting, first, True)


def sum_in_order(
    df: DataFrame, keys: Sequence[str], weight: str, name: str, copies: Sequence[str] = (), mark_ends: bool = False
) -> DataFrame:
    """Add ``name``, a running sum over rows sorted by ``keys`` in their partitions, which stay where they are.

    It is the ``weight`` (a ``long`` column without NULLs) of the rows of the same keys before this one
    in the partition. Rows equal to the one before in all of ``copies`` are left out.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = _running_sum(_without_copies(batches, copies) if copies else batches, keys, weight, name)
        return _mark_ends(batches) if mark_ends else batches

    added = [StructField(name, LongType())] + [StructField(_END, BooleanType())] * mark_ends
    return df.mapInArrow(add, StructType([*df.schema, *added]))


def count_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    weight: Column | None = None,
    name: str = "before",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the summed ``weight`` (default 1 per row) of the rows with
    the same ``keys`` that come strictly earlier in ``order``.

    Rows with a NULL key are a group of their own. ``order`` must be a total
    order within a key (end it with a unique column). With no
    ``keys`` the count runs over the whole DataFrame, e.g. to number rows.
    ``partitions`` sets the number of slices, by default the session's shuffle partitions.
    """
    w = F.lit(1) if weight is None else weight
    key = F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0)
    sort_cols = [F.col(c) for c in (*keys, *order)]

    weighted = df.withColumn(_W, F.coalesce(w.cast("long"), F.lit(0)))
    # Without an explicit count, adaptive execution may merge neighbouring
    # ranges of a small input; merged slices are still contiguous ranges.
    ranged = (
        weighted.repartitionByRange(partitions, *sort_cols) if partitions
        else weighted.repartitionByRange(*sort_cols)
    ).withColumn(_PART, F.spark_partition_id()).sortWithinPartitions(*sort_cols)
    counted = sum_in_order(ranged, keys, _W, _LOCAL, mark_ends=True)
    local = materialize(counted, "ordered-slices").withColumn(_KEY, key)

    summary = local.where(_END).groupBy(_PART).agg(
        F.min(_KEY).alias(_FIRST),
        F.max(_KEY).alias(_LAST),
        F.max_by(F.col(_LOCAL) + F.col(_W), F.struct(*sort_cols)).alias(_TAIL),
    )
    # Slices whose last key is the same form one contiguous run; the running
    # total over that run is the weight of the key up to the end of a slice.
    run = summary.withColumn(
        _RUN,
        F.sum(_TAIL).over(
            Window.partitionBy(_LAST).orderBy(_PART)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    # One row per non-empty slice: bounded by the partition count.
    by_slice = Window.orderBy(_PART)
    carry = run.select(
        _PART,
        _FIRST,
        F.when(F.lag(_LAST).over(by_slice) == F.col(_FIRST), F.lag(_RUN).over(by_slice))
        .otherwise(F.lit(0))
        .alias(_CARRY),
    )
    return (
        local.join(F.broadcast(carry), _PART)
        .withColumn(
            name,
            F.col(_LOCAL) + F.when(F.col(_KEY) == F.col(_FIRST), F.col(_CARRY)).otherwise(F.lit(0)),
        )
        .drop(_PART, _KEY, _W, _LOCAL, _END, _FIRST, _CARRY)
    )


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    start: Column | int = 1,
    name: str = "row_number",
    keys: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Consecutive numbers ``start, start+1, ...`` in ``order`` (within ``keys``)."""
    start_col = start if isinstance(start, Column) else F.lit(start)
    counted = count_before(df, keys, order, name="_nr_before", partitions=partitions)
    return counted.withColumn(name, (F.col("_nr_before") + start_col).cast("long")).drop("_nr_before")
