"""Column profiles of wide tables: kinds, null counts, top values and histograms.

Every profile scans the table once for all columns: columns are stacked into
``(column_name, value)`` rows by one projection, then aggregated together.
Nothing per value is collected; top-k lists are window-group limits applied
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOP_K = 10


def is_categorical(dtype: T.DataType) -> bool:
    """Text columns are categorical; every other type is numeric."""
    return isinstance(dtype, T.StringType)


#: Columns to profile: names of the table, or names with the expressions that compute
#: them (needed where names differ only in case, as keys of JSON rows may).
Columns = Sequence[str] | dict[str, Column]


def column_values(columns: Columns) -> dict[str, Column]:
    """The expression behind every named column."""
    return columns if isinstance(columns, dict) else {c: F.col(f"`{c}`") for c in columns}


def stack(df: DataFrame, columns: Columns, value_type: str,
          keep: Sequence[str] = ()) -> DataFrame:
    """One row per input row and column: ``*keep, column_name, value`` (cast to ``value_type``)."""
    cells = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), value.cast(value_type).alias("value"))
        for c, value in column_values(columns).items()]))
    return df.select(*keep, cells)


def column_profile(df: DataFrame) -> DataFrame:
    """``column_name, position, kind, total, nulls`` for every column, in table order."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count(F.col(f"`{f.name}`")).alias(f"_n{i}") for i, f in enumerate(fields)]
    one = df.agg(*aggs)
    rows = F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("position"),
                 F.lit("categorical" if is_categorical(f.dataType) else "numeric").alias("kind"),
                 F.col(f"_n{i}").alias("_present"))
        for i, f in enumerate(fields)]))
    return one.select("_total", rows).select(
        "column_name", "position", "kind", F.col("_total").alias("total"),
        (F.col("_total") - F.col("_present")).alias("nulls"))


def value_counts(df: DataFrame, columns: Columns, value_type: str) -> DataFrame:
    """``column_name, value, n`` for every distinct value of every column, NULL included."""
    return stack(df, columns, value_type).groupBy("column_name", "value") \
        .agg(F.count(F.lit(1)).alias("n"))


def frequency_order() -> list[Column]:
    """Count descending, then value ascending in code-point order, NULL last."""
    return [F.col("n").desc(), F.col("value").asc_nulls_last()]


def top_values(counts: DataFrame, k: int = TOP_K, group: Sequence[str] = ("column_name",)) -> DataFrame:
    """The ``k`` most frequent values per group with their ``rank`` (1..k)."""
    w = Window.partitionBy(*group).orderBy(*frequency_order())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def numeric_columns(df: DataFrame) -> list[str]:
    """Columns of numeric type, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def string_columns(df: DataFrame) -> list[str]:
    """Columns of text type, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def approx_column_profile(df: DataFrame, rsd: float = 0.02, quantile_accuracy: int = 10_000) -> DataFrame:
    """``column_name, total, nulls, distinct_estimate, median_estimate`` per column.

    Distinct counts are HyperLogLog++ sketches (relative error ``rsd``);
    medians are Greenwald-Khanna sketches (rank error ``1 / quantile_accuracy``),
    for numeric columns only. One pass, no histogram.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(c).alias(f"_n{i}"))
        aggs.append(F.approx_count_distinct(c, rsd).alias(f"_d{i}"))
        if isinstance(f.dataType, T.NumericType):
            aggs.append(F.percentile_approx(c.cast("double"), 0.5, quantile_accuracy).alias(f"_m{i}"))
    one = df.agg(*aggs)
    rows = F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"_n{i}").alias("_present"),
                 F.col(f"_d{i}").cast("double").alias("distinct_estimate"),
                 (F.col(f"_m{i}") if isinstance(f.dataType, T.NumericType)
                  else F.lit(None).cast("double")).alias("median_estimate"))
        for i, f in enumerate(fields)]))
    return one.select("_total", rows).select(
        "column_name", F.col("_total").alias("total"),
        (F.col("_total") - F.col("_present")).alias("nulls"),
        "distinct_estimate", "median_estimate")
