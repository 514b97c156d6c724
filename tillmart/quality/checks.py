"""Declarative data quality checks that count violations. Nulls fail only checks that explicitly test for them."""

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.frames import union_all

log = logging.getLogger(__name__)

PASS, WARN, ERROR = "pass", "warn", "error"

Frames = Mapping[str, DataFrame]


class CheckFailedError(ValueError):
    """Raised when rows fail a check that blocks publishing."""


@dataclass(frozen=True)
class Check:
    """Base class for checks, holding the reported column, check name and severity."""

    column: str
    test: str
    severity: str = field(default=ERROR, kw_only=True)


@dataclass(frozen=True)
class RowCheck(Check):
    """Counts the rows for which the SQL condition ``holds`` is false."""

    holds: str


@dataclass(frozen=True)
class GroupCheck(Check):
    """Filters by ``where``, groups by ``keys`` and counts the groups for which ``holds`` is false."""

    keys: Sequence[str]
    holds: str
    where: str = "true"
    with_null_keys: bool = False


@dataclass(frozen=True)
class UniqueKeyCheck(GroupCheck):
    """A check that only duplicate or null keys can fail, so non-null keys with distinct hashes always pass."""


@dataclass(frozen=True)
class ForeignKeyCheck(Check):
    """Counts the rows whose value is missing from the parent model's column of the same name."""

    parent: str
    parent_where: str = "true"


class CheckResult(NamedTuple):
    """The result of one check. ``status`` is ``pass`` if there are no failures, otherwise the check's severity."""

    model: str
    column_name: str
    test: str
    failures: int
    severity: str
    status: str

    def __str__(self) -> str:
        return (
            f"{self.model}.{self.column_name} fails {self.test} {self.failures} times"
        )


RESULT_SCHEMA = "model string, column_name string, test string, failures bigint, severity string, status string"


def not_null(column: str, severity: str = ERROR) -> Check:
    """Check that the column has no nulls."""
    return RowCheck(column, "not_null", f"{column} IS NOT NULL", severity=severity)


def accepted(column: str, values: Iterable[str | int], severity: str = ERROR) -> Check:
    """Check that the column contains only the accepted values."""
    return RowCheck(
        column,
        "accepted",
        f"{column} IN ({', '.join(map(repr, values))})",
        severity=severity,
    )


def in_range(
    column: str,
    low: str | int | None = None,
    high: str | int | None = None,
    severity: str = ERROR,
) -> Check:
    """Check that the column is within inclusive bounds, each a number or a SQL expression."""
    conditions = [
        f"{column} {op} {bound}"
        for op, bound in ((">=", low), ("<=", high))
        if bound is not None
    ]
    return RowCheck(column, "range", " AND ".join(conditions), severity=severity)


def unique(*columns: str, where: str = "true") -> Check:
    """Check that the column, or combination of columns, has no duplicates."""
    return UniqueKeyCheck(", ".join(columns), "unique", columns, "count(*) = 1", where)


def primary_key(column: str) -> tuple[Check, Check]:
    """Check that the column is unique and non-null."""
    return unique(column), not_null(column)


def unique_non_null_key(*columns: str) -> Check:
    """Check that the key is unique and has no null columns. Each distinct failing key counts as one violation."""
    condition = " AND ".join(
        ["count(*) = 1", *(f"{column} IS NOT NULL" for column in columns)]
    )
    return UniqueKeyCheck("*", "key", columns, condition, with_null_keys=True)


def one_current_row(key: str, where: str = "true") -> Check:
    """Check that each key in an SCD Type 2 table has exactly one current version."""
    return GroupCheck(key, "one_current_row", [key], "count_if(is_current) = 1", where)


def references(
    column: str, parent: str, where: str = "true", severity: str = ERROR
) -> Check:
    """Check referential integrity against the ``parent`` model, filtered by ``where``."""
    return ForeignKeyCheck(column, "references", parent, where, severity=severity)


def _count_row_violations(
    df: DataFrame, checks: Mapping[int, Check], models: Frames
) -> DataFrame:
    """Count row and foreign key violations in one scan. Values are pre-aggregated so each is looked up once."""

    def build_check_columns(check_id: int) -> list[Column]:
        check = checks[check_id]
        # Row checks have no parent, so their violations are never removed by the anti join.
        value = (
            F.when(~F.expr(check.holds), "")
            if isinstance(check, RowCheck)
            else F.col(check.column).cast("string")
        )
        return [F.lit(check_id).alias("number"), value.alias("value")]

    values_df = df.select(
        F.inline(
            F.array(*[F.struct(*build_check_columns(check_id)) for check_id in checks])
        )
    )
    counts_df = values_df.dropna().groupBy("number", "value").count()
    fk_checks = {
        check_id: check
        for check_id, check in checks.items()
        if isinstance(check, ForeignKeyCheck)
    }
    if parent_dfs := [
        models[check.parent].where(check.parent_where).select(*build_check_columns(i))
        for i, check in fk_checks.items()
    ]:
        counts_df = counts_df.join(
            union_all(parent_dfs), ["number", "value"], "left_anti"
        )
    return counts_df.select("number", "count")


def _find_failing_groups(df: DataFrame, check: GroupCheck, screen: bool) -> DataFrame:
    filtered_df = (
        df if check.with_null_keys else df.dropna(subset=list(check.keys))
    ).where(check.where)
    if screen and isinstance(check, UniqueKeyCheck):
        keys_not_null = reduce(and_, [F.col(key).isNotNull() for key in check.keys])
        hash_counts_df = filtered_df.groupBy(
            F.when(keys_not_null, F.xxhash64(*check.keys)).alias("hash")
        ).count()
        return hash_counts_df.where(F.col("hash").isNull() | (F.col("count") > 1))
    return (
        filtered_df.groupBy(*check.keys)
        .agg(F.expr(check.holds).alias("_holds"))
        .where("NOT _holds")
    )


def _iter_violation_counts(
    df: DataFrame, checks: Mapping[int, Check], models: Frames, screen: bool
) -> Iterator[DataFrame]:
    """Yield DataFrames with the check ID (``number``) and a violation ``count``."""
    count_col = F.lit(1).cast("bigint").alias("count")
    for check_id, check in checks.items():
        if isinstance(check, GroupCheck):
            yield _find_failing_groups(df, check, screen).select(
                F.lit(check_id).alias("number"), count_col
            )
    if row_level_checks := {
        check_id: check
        for check_id, check in checks.items()
        if not isinstance(check, GroupCheck)
    }:
        yield _count_row_violations(df, row_level_checks, models)


def _collect_failure_counts(
    suite: Mapping[str, Mapping[int, Check]], models: Frames, screen: bool
) -> dict[tuple[str, int], int]:
    """Collect violation counts per model and check.

    With ``screen``, unique key checks count duplicate or null hashes instead of keys, which shuffles far less data.
    """
    failures = {
        (name, check_id): 0 for name, checks in suite.items() for check_id in checks
    }
    if not failures:
        return failures
    violations_df = union_all(
        df.withColumn("model", F.lit(name))
        for name, checks in suite.items()
        for df in _iter_violation_counts(models[name], checks, models, screen)
    )
    totals = violations_df.groupBy("model", "number").sum("count").collect()
    return failures | {(name, check_id): count for name, check_id, count in totals}


def run_checks(
    suite: Mapping[str, Sequence[Check]], models: Frames
) -> list[CheckResult]:
    """Run the checks for all models in the suite in one Spark query, log failures and return all results.

    Unique key checks compare hashes first. Any that fail are rerun on the actual keys in a second query.
    """
    failures = _collect_failure_counts(
        {name: dict(enumerate(checks)) for name, checks in suite.items()},
        models,
        screen=True,
    )
    recheck_suite = {
        name: {
            i: check
            for i, check in enumerate(checks)
            if isinstance(check, UniqueKeyCheck) and failures[name, i]
        }
        for name, checks in suite.items()
    }
    failures |= _collect_failure_counts(recheck_suite, models, screen=False)
    results = []
    for name, checks in suite.items():
        for check_id, check in enumerate(checks):
            count = failures[name, check_id]
            status = check.severity if count else PASS
            results.append(
                CheckResult(
                    name, check.column, check.test, count, check.severity, status
                )
            )
            if count:
                log.warning("%s: %s", status, results[-1])
    return results


def blocking_failures(results: Iterable[CheckResult]) -> list[str]:
    """Return a message for each failure that blocks publishing. Warnings are non-blocking."""
    return [str(result) for result in results if result.status == ERROR]


def enforce_checks(
    name: str,
    df: DataFrame,
    checks: Sequence[Check],
    related_models: Frames | None = None,
) -> None:
    """Raise ``CheckFailedError`` if the DataFrame fails any check with severity ``error``."""
    if errors := blocking_failures(
        run_checks({name: checks}, {**(related_models or {}), name: df})
    ):
        raise CheckFailedError("; ".join(errors))
