"""Attach one per-key row to every row of that key, spreading hot keys over many tasks.

A plain equi-join on ``customer_id`` sends all of a customer's events to one
task. Event stores routinely have accounts holding a large share of all rows
(bots, shared test accounts), so a key with more than ``rows_per_task`` rows is
*salted*: its rows are spread over ``ceil(n / rows_per_task)`` salt values by a
hash of their own identity, and its per-key row is replicated once per salt.

Every such key is salted. Their list is broadcast: it holds at most one key per
``rows_per_task`` rows of the input, a few megabytes for a trillion rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_TASK = 2_000_000

_SALT = "_eventide_salt"
_N_SALT = "_eventide_n_salt"


def hot_keys(per_key: DataFrame, key: str, count_col: str,
             rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """The keys with more than ``rows_per_task`` rows and their salt counts."""
    return (per_key
            .where(F.col(count_col) > F.lit(rows_per_task))
            .select(key, F.ceil(F.col(count_col) / F.lit(rows_per_task)).cast("int").alias(_N_SALT)))


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, count_col: str,
                 spread_cols: list[str],
                 rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Inner-join ``rows`` to ``per_key`` (one row per ``key``), salting hot keys.

    ``count_col`` in ``per_key`` holds the number of ``rows`` of each key, and
    ``spread_cols`` identify a row (equal rows land on the same salt, so later
    de-duplication within a key stays local).
    """
    hot = F.broadcast(hot_keys(per_key, key, count_col, rows_per_task))
    salted_rows = (rows.join(hot, key, "left")
                   .withColumn(_SALT, F.pmod(F.xxhash64(*spread_cols),
                                             F.coalesce(F.col(_N_SALT), F.lit(1))).cast("int"))
                   .drop(_N_SALT))
    # The per-key side derives its salt count from its own row count.
    count = F.col(count_col)
    n_salt = F.when(count > F.lit(rows_per_task), F.ceil(count / F.lit(rows_per_task))).otherwise(1)
    salted_keys = per_key.withColumn(_SALT, F.explode(F.sequence(F.lit(0), n_salt.cast("int") - 1)))
    return salted_rows.join(salted_keys, [key, _SALT]).drop(_SALT)
