"""Declarative data-quality checks evaluated as Spark aggregates.

A check selects violating rows and passes when there are none.  All
``not_null`` and ``accepted_values`` checks of one table share a single
aggregate pass, and its ``unique`` and its ``relationships`` checks one
shuffle each of values with their counts, so no row of the table takes part
in a join.  The report is one lazy DataFrame (a union of
one-row aggregates), so a single action evaluates the whole suite.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["model", "test", "column_name", "failures"]


@dataclass(frozen=True)
class Check:
    """One declared check on a model column (or expression).

    ``severity`` is ``error`` for checks whose failure means a load is
    broken (downstream loads are blocked), ``warn`` for checks that report
    known source-data gaps without blocking.
    """

    model: str
    test: str
    column_name: str
    expression: str | None = None
    values: tuple = ()
    parent: str | None = None
    parent_field: str | None = None
    severity: str = "error"

    def column(self) -> Column:
        return F.expr(self.expression) if self.expression else F.col(self.column_name)


def _single_pass(model: str, table: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """The ``not_null`` and ``accepted_values`` checks of one table: each is a counter of the same aggregate."""
    counters = []
    for c in checks:
        value = c.column()
        if c.test == "not_null":
            counters.append(F.count_if(value.isNull()))
        elif c.test == "accepted_values":
            counters.append(F.count_distinct(F.when(value.isNotNull() & ~value.isin(*c.values), value)))
        else:
            raise ValueError(f"unknown check {c.test}")
    counts = table.agg(*[counter.alias(f"_{i}") for i, counter in enumerate(counters)])
    stacked = ", ".join(f"'{c.test}', '{c.column_name}', `_{i}`" for i, c in enumerate(checks))
    return counts.selectExpr(
        f"'{model}' AS model", f"stack({len(checks)}, {stacked}) AS (test, column_name, failures)"
    ).select("model", "test", "column_name", F.col("failures").cast("bigint").alias("failures"))


def _counted_values(table: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """``_check``, ``_v``, ``_n``: how often each checked column has each value, counted in a single shuffle.

    Each row contributes one ``(check, value)`` pair per checked column,
    the value carried as text (text equality is value equality for the key
    types checked: ids, timestamps and text).  Nulls are left out.
    """
    pairs = table.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(i).alias("_check"), c.column().cast("string").alias("_v"))
                for i, c in enumerate(checks)
            ])
        ).alias("_p")
    ).select("_p._check", "_p._v")
    return pairs.where(F.col("_v").isNotNull()).groupBy("_check", "_v").agg(F.count(F.lit(1)).alias("_n"))


def _unique(model: str, table: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """All unique checks of one table: the number of repeated values."""
    repeated = _counted_values(table, checks).where(F.col("_n") > 1)
    return _report(model, checks, repeated.groupBy("_check").agg(F.count(F.lit(1)).alias("failures")))


def _relationships(model: str, table: DataFrame, checks: Sequence[Check], tables: Mapping[str, DataFrame]) -> DataFrame:
    """All relationship checks of one table: the rows whose key no parent has.

    The rows are counted per key first, and only the keys meet the parents.
    """
    parents = None
    for i, c in enumerate(checks):
        keys = tables[c.parent].select(F.lit(i).alias("_check"), F.col(c.parent_field).cast("string").alias("_v"))
        parents = keys if parents is None else parents.unionByName(keys)
    lost = _counted_values(table, checks).join(parents, ["_check", "_v"], "left_anti")
    return _report(model, checks, lost.groupBy("_check").agg(F.sum("_n").alias("failures")))


def _report(model: str, checks: Sequence[Check], failures: DataFrame) -> DataFrame:
    """A row for every check, also for those without ``failures``."""
    names = failures.sparkSession.createDataFrame(
        [(i, model, c.test, c.column_name) for i, c in enumerate(checks)],
        "_check int, model string, test string, column_name string",
    )
    return names.join(failures, "_check", "left").select(
        "model", "test", "column_name", F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures")
    )


def evaluate(checks: Sequence[Check], tables: Mapping[str, DataFrame]) -> DataFrame:
    """One report row per check: ``model, test, column_name, failures`` (passing checks included)."""
    parts: list[DataFrame] = []
    by_model: dict[str, list[Check]] = {}
    for c in checks:
        by_model.setdefault(c.model, []).append(c)
    for model, model_checks in by_model.items():
        table = tables[model]
        single = [c for c in model_checks if c.test not in ("unique", "relationships")]
        if single:
            parts.append(_single_pass(model, table, single))
        related = [c for c in model_checks if c.test == "relationships"]
        if related:
            parts.append(_relationships(model, table, related, tables))
        unique = [c for c in model_checks if c.test == "unique"]
        if unique:
            parts.append(_unique(model, table, unique))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


class ChecksFailed(RuntimeError):
    """Raised by ``gate`` when a blocking check fails; downstream loads must not run."""


def gate(report_rows: Sequence, checks: Sequence[Check]) -> list:
    """Raise ``ChecksFailed`` if any ``error`` check failed; return the failing ``warn`` rows.

    ``report_rows`` are the collected report rows (one per check, a bounded list).
    """
    severity = {(c.model, c.test, c.column_name): c.severity for c in checks}
    failing = [r for r in report_rows if r["failures"] and r["failures"] > 0]
    blocking = [r for r in failing if severity.get((r["model"], r["test"], r["column_name"])) == "error"]
    if blocking:
        names = ", ".join(f"{r['model']}.{r['test']}({r['column_name']})={r['failures']}" for r in blocking)
        raise ChecksFailed(f"blocking checks failed: {names}")
    return failing
