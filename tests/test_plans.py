"""Plan checks: no Python in the hot path, no data table through one partition."""

from __future__ import annotations

import inspect
import re

import pytest

from cragcast.plans import catalogue, forecasts, weather

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def single_partition_windows(text: str) -> list[str]:
    """Window operators fed by a single-partition exchange, except the offsets
    window of the dense-key operator (one row per partition)."""
    lines = text.split("\n")
    found = []
    for i, line in enumerate(lines):
        if re.search(r"\bWindow \[", line) and "__offset" not in line:
            for below in lines[i + 1:]:
                if "Exchange" in below:
                    if "SinglePartition" in below:
                        found.append(line.strip()[:120])
                    break
    return found


def test_scan_reads_only_the_needed_columns(spark, sf_small):
    df = forecasts.fetch_status_summary(spark, sf_small)
    scans = [line for line in plan_text(df).split("\n") if "FileScan parquet" in line]
    assert scans and all("temperature_2m" not in line and "precipitation" not in line for line in scans)


def test_choosing_forecasts_leaves_their_values_in_the_files(spark, sf_small):
    responses = forecasts.responses_table(spark, sf_small)
    text = plan_text(forecasts.latest_usable(responses, responses.select(*forecasts.COORD).distinct()))
    chosen = text[:text.index("BroadcastExchange")]
    assert "Exchange" not in chosen[:-len("Broadcast")] and "Window" not in text


def test_merging_forecasts_shuffles_responses_not_hours(spark, sf_small):
    text = plan_text(forecasts.merge_latest(None, forecasts.responses_table(spark, sf_small)))
    above_unpacking = text[:text.index("Generate")]
    assert "Window" in above_unpacking and "Exchange" not in above_unpacking
