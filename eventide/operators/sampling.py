"""Labels, class counts, reproducible class-capped samples and train/evaluation splits.

Sampling and splitting draw one uniform number per row from a 64-bit hash of a
salt and the row's key, so the same input gives the same rows whatever the
partitioning, run or retry (``sampleBy`` and ``randomSplit`` depend on
partition layout). Sample and split use different salts, so they are
independent of each other and of the label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_SALT = "eventide-sample"
SPLIT_SALT = "eventide-split"
DEFAULT_CLASS_CAP = 10_000

_MASK_53 = (1 << 53) - 1


def binary_label(target: str = "target") -> Column:
    """1 when the raw conversion count is at least 1, else 0 (a NULL count included)."""
    return F.when(F.col(target) >= 1, 1).otherwise(0).cast("int")


def uniform(key: Column | str, salt: str) -> Column:
    """A deterministic uniform number in ``[0, 1)`` per key and salt."""
    key = F.col(key) if isinstance(key, str) else key
    bits = F.xxhash64(F.lit(salt), key).bitwiseAND(F.lit(_MASK_53))
    return bits.cast("double") / F.lit(float(1 << 53))


def class_counts(df: DataFrame, label: str = "label") -> DataFrame:
    """``label, n``: rows per label."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))


def stratified_sample(df: DataFrame, key: str, label: str = "label",
                      cap: int = DEFAULT_CLASS_CAP, salt: str = SAMPLE_SALT) -> DataFrame:
    """Keep each row with probability ``min(1, cap / rows of its class)``.

    The cap is an expected size per class, not a limit. Class counts are one
    row per label, so they are broadcast.
    """
    counts = class_counts(df, label).select(
        F.col(label).alias("_label"),
        F.least(F.lit(1.0), F.lit(float(cap)) / F.col("n")).alias("_keep"))
    joined = df.join(F.broadcast(counts), F.col(label).eqNullSafe(F.col("_label")))
    return joined.where(uniform(key, salt) < F.col("_keep")).drop("_label", "_keep")


def split_column(key: str, train_share: float = 0.5, salt: str = SPLIT_SALT) -> Column:
    """``'training'`` with probability ``train_share``, else ``'evaluation'``."""
    return F.when(uniform(key, salt) < F.lit(train_share), F.lit("training")) \
        .otherwise(F.lit("evaluation"))


def fill_features(columns: list[str], age_fill: float = -1.0, other_fill: float = 0.0,
                  age_prefixes: tuple[str, ...] = ("last_", "first_", "dLast_", "dFirst_")) -> list[Column]:
    """Columns with NULL replaced: ``age_fill`` for ages (0 means 'just now'), else ``other_fill``."""
    out = []
    for c in columns:
        fill = age_fill if c.startswith(age_prefixes) else other_fill
        out.append(F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(fill)).alias(c))
    return out
