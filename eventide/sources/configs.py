"""Job definitions (``job_configs``): tenant, event types, target, date glob, windows.

A job table is configuration -- a handful of rows -- so it is collected to the
driver and its values become literals in the plans of the jobs it defines.
"""

from __future__ import annotations

import datetime as _dt
import json
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from eventide.session import read_table


@dataclass(frozen=True)
class JobConfig:
    config_id: str
    instance: str
    company: str
    target_event: str
    allowed_events: tuple[str, ...]
    date_glob: str
    periods: tuple[int, ...]
    as_of_us: int
    horizon_days: int = 7
    eligible_filter: dict | None = field(default=None, hash=False)
    target_filter: dict | None = field(default=None, hash=False)

    @property
    def as_of(self) -> _dt.datetime:
        """The as-of instant as a UTC datetime."""
        return _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc) + _dt.timedelta(microseconds=self.as_of_us)

    @property
    def feature_types(self) -> list[str]:
        """Allowed types other than the target: the types that yield features."""
        return [t for t in self.allowed_events if t != self.target_event]

    @property
    def read_types(self) -> list[str]:
        """Every type the job reads: the allow-list plus the target (read for labelling)."""
        types = list(self.allowed_events)
        if self.target_event not in types:
            types.append(self.target_event)
        return types

    @property
    def kind(self) -> str:
        """``churn`` (target is the campaign), ``cohort`` (has a target filter) or ``conversion``."""
        if self.target_event == "campaign":
            return "churn"
        if self.target_filter:
            return "cohort"
        return "conversion"


def _parse_filter(text):
    if text is None:
        return None
    return json.loads(text) if isinstance(text, str) else text


def load_job_configs(spark: SparkSession, data_dir: str) -> dict[str, JobConfig]:
    """All job definitions of ``data_dir``'s ``job_configs`` table, by ``config_id``."""
    # as_of travels as epoch microseconds: collected timestamps would be
    # converted to the driver process's local zone.
    table = read_table(spark, data_dir, "job_configs")
    rows = table.withColumn("_as_of_us", F.unix_micros("as_of")).collect()
    out = {}
    for r in rows:
        out[r["config_id"]] = JobConfig(
            config_id=r["config_id"], instance=r["instance"], company=r["company"],
            target_event=r["target_event"], allowed_events=tuple(r["allowed_events"]),
            date_glob=r["date_glob"], periods=tuple(int(p) for p in r["periods"]),
            as_of_us=int(r["_as_of_us"]), horizon_days=int(r["horizon_days"]),
            eligible_filter=_parse_filter(r["eligible_filter"]),
            target_filter=_parse_filter(r["target_filter"]))
    return out


def job_config(spark: SparkSession, data_dir: str, config_id: str) -> JobConfig:
    """One job definition by id."""
    configs = load_job_configs(spark, data_dir)
    if config_id not in configs:
        raise KeyError(f"no job configuration {config_id!r}; have {sorted(configs)}")
    return configs[config_id]
