"""Running sums within groups that never put a whole group in one task.

A window ``partitionBy(group).orderBy(key)`` sends every row of a group to one
task; a histogram of a near-unique column, or one heavy customer, then becomes
a single straggler. Here rows are dealt into ranges of ``(group, key)``, each
range computes its local running sum, and each range is offset by the group's
total in earlier ranges (a small table: one row per group and range).

A row's range follows from its own values and a fixed list of split points, so
every use of the rows, and every retry of a task, puts it in the same range.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANGE = "_eventide_range"
#: Rows that a range should hold at most, and rows sampled for each range to place the split points.
ROWS_PER_RANGE = 2_000_000
_SAMPLED_PER_RANGE = 20
#: Levels of the search for a row's range that are compiled as branches; a list of split points serves those below.
_BRANCH_LEVELS = 4


def _sample(keys: DataFrame, size: int) -> tuple[list, float]:
    """The ``size`` keys ``k`` with the lowest hashes, in their own order, and about how many keys there are.

    Hashes are spread evenly, so the highest one taken tells which share of all keys was taken.
    """
    taken = keys.withColumn("h", F.xxhash64("k")).orderBy("h", "k").limit(size).orderBy("k").collect()
    hashes = {r["h"] for r in taken}
    share = (max(hashes) + 2 ** 63 + 1) / 2 ** 64 if len(taken) == size else 1.0
    return [r["k"] for r in taken], len(hashes) / share


def range_number(df: DataFrame, cols: Sequence[str], num_ranges: int | None = None) -> Column:
    """The number of the range of ``cols`` that a row of ``df`` lies in, in their order.

    There are as many ranges as shuffle partitions, and more where these would hold over
    :data:`ROWS_PER_RANGE` rows. Split points come from a sample chosen by hash. Each row is compared with only
    the logarithm of their number.
    """
    types = dict(df.select(*cols).dtypes)
    key = F.struct(*[F.col(c).alias(c) for c in cols])
    keys = df.select(key.alias("k"))
    at_least = num_ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample, rows = _sample(keys, at_least * _SAMPLED_PER_RANGE)
    num_ranges = num_ranges or max(at_least, math.ceil(rows / ROWS_PER_RANGE))
    if num_ranges > at_least:
        sample, _ = _sample(keys, num_ranges * _SAMPLED_PER_RANGE)
    step = max(1, len(sample) // num_ranges)
    splits = sample[step::step] if num_ranges > 1 else []

    def search(low: int, high: int) -> Column:
        """``low`` and the number of split points from there to ``high`` that the row isn't below."""
        lists = {c: F.lit([k[c] for k in splits[low:high]]).cast(f"array<{types[c]}>") for c in cols}
        steps = [1 << i for i in reversed(range((high - low).bit_length()))]

        def advance(found: Column, step: Column) -> Column:
            split = F.struct(*[F.get(points, found + step - 1).alias(c) for c, points in lists.items()])
            return F.when((found + step <= high - low) & (split <= key), found + step).otherwise(found)

        return F.aggregate(F.lit(steps), F.lit(0), advance) + low

    def place(low: int, high: int, level: int = 0) -> Column:
        if low == high:
            return F.lit(low)
        if level > _BRANCH_LEVELS:
            return search(low, high)
        mid = (low + high) // 2
        split = F.struct(*[F.lit(splits[mid][c]).cast(types[c]).alias(c) for c in cols])
        return F.when(key < split, place(low, mid, level + 1)).otherwise(place(mid + 1, high, level + 1))

    return place(0, len(splits))


def running_aggs(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                 specs: dict[str, tuple[str, str | None]], exclusive: bool = False,
                 num_ranges: int | None = None, keep_ranges: bool = False) -> DataFrame:
    """Add running aggregates within ``group_cols`` in ascending ``order_cols`` order.

    ``specs`` maps an output name to ``("sum", column)``, ``("sum", None)`` (a row
    count) or ``("max", column)``. With ``exclusive`` the current row is left out
    (aggregates over strictly earlier rows; null when there are none).
    ``order_cols`` must order rows within a group totally.

    With ``keep_ranges`` the range number stays in the output, and a later call
    on that output uses the same ranges.
    """
    if _RANGE in df.columns:
        ranged = df
    else:
        ranged = df.withColumn(_RANGE, range_number(df, [*group_cols, *order_cols], num_ranges))
    fns = {"sum": F.sum, "max": F.max}
    exprs = {out: (kind, F.lit(1).cast("long") if col is None else F.col(col))
             for out, (kind, col) in specs.items()}
    end = -1 if exclusive else Window.currentRow
    w_local = (Window.partitionBy(_RANGE, *group_cols).orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, end))
    local = ranged
    for out, (kind, e) in exprs.items():
        local = local.withColumn(f"_local_{out}", fns[kind](e).over(w_local))
    sizes = ranged.groupBy(*group_cols, _RANGE).agg(
        *[fns[kind](e).alias(f"_part_{out}") for out, (kind, e) in exprs.items()])
    w_before = (Window.partitionBy(*group_cols).orderBy(_RANGE)
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(*group_cols, _RANGE, *[
        fns[kind](f"_part_{out}").over(w_before).alias(f"_offset_{out}") for out, (kind, _) in exprs.items()])
    joined = local.join(offsets, [*group_cols, _RANGE])
    for out, (kind, _) in exprs.items():
        lo, off = F.col(f"_local_{out}"), F.col(f"_offset_{out}")
        if kind == "sum":
            value = F.coalesce(lo, F.lit(0)) + F.coalesce(off, F.lit(0))
            if exclusive:
                value = F.when(lo.isNull() & off.isNull(), F.lit(None)).otherwise(value)
        else:
            value = F.greatest(lo, off)
        joined = joined.withColumn(out, value).drop(f"_local_{out}", f"_offset_{out}")
    return joined if keep_ranges else joined.drop(_RANGE)


def running_sums(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence,
                 sums: dict[str, str | None], num_ranges: int | None = None) -> DataFrame:
    """Inclusive running sums (output name -> summed column, or None for a row count)."""
    return running_aggs(df, group_cols, order_cols, {o: ("sum", c) for o, c in sums.items()},
                        num_ranges=num_ranges)


def running_sum(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence,
                value: str | None, out: str, num_ranges: int | None = None) -> DataFrame:
    """Add ``out``: the inclusive running sum of ``value`` (or a running count when
    ``value`` is None); see :func:`running_aggs`."""
    return running_sums(df, group_cols, order_cols, {out: value}, num_ranges)
