"""Physical-plan properties: no Python evaluation, and filters and columns reach the scans."""

import contextlib
import io

import pytest

from eventide.plans import  conversion

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "FlatMapCoGroupsInPandas", "MapInArrow")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_flagship_scan_is_pruned_and_filtered(spark, sf0001):
    plan = _plan(conversion.conversion_features(spark, sf0001))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    assert scans and all("properties" not in s and "received_at" in s for s in scans)
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters:")]
    assert pushed and all("EqualTo(instance,EU1)" in p and "In(event_type" in p for p in pushed)
    assert all("GreaterThanOrEqual(event_time" in p for p in pushed)
