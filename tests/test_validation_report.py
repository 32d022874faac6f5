"""The detailed validation report, over made-up routes with faults, and its JSON files."""

from __future__ import annotations

import glob
import json

from cragcast.operators.checks import RESULT_COLUMNS
from cragcast.plans import quality
from cragcast.plans.catalogue import clean_routes
from cragcast.schemas import ROUTE_PUBLIC_COLUMNS
from cragcast.sources.snapshots import Workspace


def test_report_agrees_with_the_suites_and_the_rows(spark, odd_dir):
    ws = Workspace(spark, odd_dir)
    report = {(r["suite"], r["check_index"]): r for r in quality.validation_report(spark, odd_dir, ws).collect()}
    suites = quality.route_suite(spark, odd_dir, ws).unionByName(quality.weather_suite(spark, odd_dir, ws)).collect()
    assert len(report) == len(suites) == 28
    for row in suites:
        assert [report[row["suite"], row["check_index"]][c] for c in RESULT_COLUMNS] == list(row)
    routes = clean_routes(spark, odd_dir, ws).collect()
    for row in report.values():
        if row["check_type"] == "expect_not_null":
            bad = [r["crag_id"] for r in routes if r[row["column_name"]] is None]
            assert row["observed"] is None
        elif row["check_type"] == "expect_distinct_set":
            bad = [r["crag_id"] for r in routes if r["country"] not in (None, "England")]
            assert row["observed"] == sorted({r["country"] for r in routes} - {None})
        else:
            assert row["element_count"] is row["unexpected_percent"] is row["sample_crag_ids"] is None
            continue
        assert row["element_count"] == len(routes) and row["unexpected_count"] == len(bad)
        assert row["unexpected_percent"] == 100 * len(bad) / len(routes)
        assert row["sample_crag_ids"] == sorted(set(bad))[:20]
    assert report["crag_suite", 1]["observed"] == ["12"]
    assert report["crag_suite", 2]["observed"] == [str(len(routes))]
    assert report["crag_suite", 8]["observed"] == sorted(ROUTE_PUBLIC_COLUMNS)
    assert report["weather_suite", 4]["observed"] == ["timestamp"]
    files = glob.glob(f"{ws.path('reports', ws.run_id, 'details', 'reports').removeprefix('file:')}/*/*.txt")
    saved = [json.loads(open(file).read()) for file in files]
    assert {s["suite"] for s in saved} == {"crag_suite", "weather_suite"}
    assert all(set(check) == set(quality.REPORT_COLUMNS) - {"suite"} for s in saved for check in s["results"])


def test_report_of_no_rows(spark, sf_small, tmp_path):
    ws = Workspace(spark, sf_small)
    found = quality.detailed_results(spark, clean_routes(spark, sf_small, ws).limit(0),
                                     quality.weather_table(spark, sf_small, ws), str(tmp_path)).collect()
    counted = [r for r in found if r["element_count"] is not None]
    assert {(r["element_count"], r["unexpected_percent"], tuple(r["sample_crag_ids"])) for r in counted} == {(0, None, ())}
    assert len(found) == 28 and len(counted) == 5
