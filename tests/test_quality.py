"""Edge-case tests for data quality checks, feed rules and metrics."""

import random

import pytest

from tests.builders import at, instant, line, make_raw_tables
from tests.support import rows_of
from tillmart.frames import literal_frame
from tillmart.plans.models import Models
from tillmart.quality import checks
from tillmart.quality.feed_rules import POS_SALES_CONTRACT, find_violations
from tillmart.quality.metrics import METRICS_HISTORY, record_metrics


def test_all_checks_run_and_only_errors_are_blocking(spark):
    df = literal_frame(
        spark,
        [("a", 1), ("a", 5), ("a", None), ("b", 9), (None, 2), (None, 2)],
        "code string, size int",
    )
    parent_tables = {"codes": literal_frame(spark, [("b",), (None,)], "code string")}
    warning_check = checks.references("code", "codes", severity=checks.WARN)
    suite = [
        *checks.primary_key("code"),
        checks.accepted("code", "ab"),
        checks.in_range("size", 2, 5),
        warning_check,
    ]
    results = checks.run_checks({"rows": suite}, {"rows": df, **parent_tables})
    assert [(result.failures, result.status) for result in results] == [
        (1, "error"),
        (2, "error"),
        (0, "pass"),
        (2, "error"),
        (3, "warn"),
    ]
    assert len(checks.blocking_failures(results)) == 3
    checks.enforce_checks("rows", df, [warning_check], parent_tables)


def test_feed_rules_validate_raw_values(spark):
    transaction_id = "T-S001-20250901-00001"
    lines = [
        line(transaction_id),
        line(transaction_id, _file_row_number=1),
        line(transaction_id, promo_code="", tender_type=None),
        line(transaction_id + "\n", line_no=0, sku="a"),
    ]
    raw = make_raw_tables(
        spark,
        pos_sales_lines=lines,
        erp_stores=[{"store_id": "S001"}, {}],
        erp_products=[{"sku": "A"}],
    )
    assert rows_of(
        find_violations(raw, POS_SALES_CONTRACT),
        "_file_row_number",
        "column_name",
        "rule",
    ) == [
        (3, "promo_code", "allowed"),
        (3, "tender_type", "required"),
        (3, "transaction_id", "unique"),
        (4, "line_no", "min"),
        (4, "sku", "references"),
        (4, "transaction_id", "pattern"),
    ]


def test_empty_input_metrics_are_zero_or_null_and_appended_to_history(spark, warehouse):
    models = Models(make_raw_tables(spark))
    for run_time in ("09-01", "09-02"):
        metrics = dict(
            rows_of(
                record_metrics(models, warehouse, instant(run_time)),
                "metric",
                "metric_value",
            )
        )
    assert (
        metrics["row_count"],
        metrics["blank_count"],
        metrics["null_percent"],
        metrics["avg"],
    ) == (0, 0, None, None)
    assert warehouse.table(METRICS_HISTORY).read().count() == 28
