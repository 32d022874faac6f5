"""Declarative checks evaluated together in one pass over a table.

A check names the aggregate metrics it needs and how to turn them into a
verdict.  ``run_checks`` computes every metric of every check in a single
``agg`` (one scan, partial aggregation before the only shuffle) and expands
the one-row result into one row per check with ``inline``.  Schema-level
checks need no metric at all.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULT_COLUMNS = ["suite", "check_index", "check_type", "column_name", "success", "unexpected_count"]


@dataclass
class Check:
    """One expectation.

    ``metrics`` maps a metric name to an aggregate expression over the table;
    ``verdict`` receives a function that resolves a metric name to a column of
    the aggregated row and returns ``(success, unexpected_count)`` columns.
    ``observed`` gets the same function and returns what was found, as a list of
    texts.  ``failing`` tells for a row whether it counts as unexpected.
    """

    check_type: str
    column_name: str | None
    verdict: Callable[[Callable[[str], Column]], tuple[Column, Column | None]]
    metrics: dict[str, Column] = field(default_factory=dict)
    observed: Callable[[Callable[[str], Column]], Column] | None = None
    failing: Column | None = None


def run_checks(df: DataFrame, suite: str, checks: list[Check], with_observed: bool = False) -> DataFrame:
    """One row per check: suite, 1-based index, type, column, success, unexpected.

    ``with_observed`` adds what each check has found, sorted.
    """
    aggs, names = [], {}
    for i, check in enumerate(checks):
        for name, expr in check.metrics.items():
            alias = f"m{i}_{name}"
            names[(i, name)] = alias
            aggs.append(expr.alias(alias))
    one_row = df.agg(*aggs) if aggs else df.agg(F.count(F.lit(1)).alias("__rows"))
    rows = []
    for i, check in enumerate(checks):
        metric = lambda n, i=i: F.col(names[(i, n)])
        success, unexpected = check.verdict(metric)
        found = check.observed(metric) if check.observed else F.lit(None)
        rows.append(F.struct(
            F.lit(suite).alias("suite"), F.lit(i + 1).alias("check_index"),
            F.lit(check.check_type).alias("check_type"),
            F.lit(check.column_name).cast("string").alias("column_name"),
            F.coalesce(success, F.lit(False)).alias("success"),
            (unexpected if unexpected is not None else F.lit(None)).cast("long").alias("unexpected_count"),
            *([F.array_sort(found.cast("array<string>")).alias("observed")] if with_observed else [])))
    return one_row.select(F.inline(F.array(*rows)))


# --------------------------------------------------------------------------
# Check constructors
# --------------------------------------------------------------------------

def missing(col: Column, floating: bool) -> Column:
    return (col.isNull() | F.isnan(col)) if floating else col.isNull()


def count_of(condition: Column, copies: Column | None) -> Column:
    """Rows for which ``condition`` holds; ``copies`` says how many rows of the checked table one row stands for."""
    return F.count_if(condition) if copies is None else F.coalesce(F.sum(F.when(condition, copies)), F.lit(0))


def texts(*values) -> Column:
    return F.array(*(value.cast("string") if isinstance(value, Column) else F.lit(str(value)) for value in values))


def column_count(df: DataFrame, expected: int) -> Check:
    ok = len(df.columns) == expected
    return Check("expect_column_count", None, lambda m: (F.lit(ok), None), observed=lambda m: texts(len(df.columns)))


def row_count(expected: int, copies: Column | None = None) -> Check:
    return Check("expect_row_count", None,
                 lambda m: (m("rows") == F.lit(expected), None),
                 {"rows": count_of(F.lit(True), copies)}, lambda m: texts(m("rows")))


def column_set(df: DataFrame, expected: list[str]) -> Check:
    ok = set(df.columns) == set(expected)
    return Check("expect_column_set", None, lambda m: (F.lit(ok), None), observed=lambda m: texts(*df.columns))


def column_type(df: DataFrame, column: str, expected: str) -> Check:
    observed = df.schema[column].dataType.simpleString() if column in df.columns else None
    return Check("expect_column_type", column, lambda m: (F.lit(observed == expected), None),
                 observed=lambda m: texts(observed) if observed else F.array())


def not_null(df: DataFrame, column: str, copies: Column | None = None) -> Check:
    floating = df.schema[column].dataType.typeName() in ("double", "float")
    failing = missing(F.col(column), floating)
    return Check("expect_not_null", column, lambda m: (m("missing") == 0, m("missing")),
                 {"missing": count_of(failing, copies)}, failing=failing)


def distinct_set(column: str, expected: list[str], copies: Column | None = None) -> Check:
    """Distinct non-null values must equal ``expected`` (a subset fails)."""
    outside = F.col(column).isNotNull() & ~F.col(column).isin(*expected)
    # Only a report needs the values; elsewhere the optimizer leaves the set out.
    metrics = {"outside": count_of(outside, copies), "values": F.collect_set(column)}
    for j, value in enumerate(expected):
        metrics[f"has{j}"] = F.max(F.col(column) == F.lit(value))

    def verdict(m):
        ok = m("outside") == 0
        for j in range(len(expected)):
            ok = ok & F.coalesce(m(f"has{j}"), F.lit(False))
        return ok, m("outside")
    return Check("expect_distinct_set", column, verdict, metrics, lambda m: m("values"), outside)
