"""Test column expressions. All malformed values and documents are synthetic."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import at
from tillmart.frames import literal_frame
from tillmart.functions import times
from tillmart.functions.json_fields import is_json, with_json_fields
from tillmart.functions.keys import hash_key, version_key
from tillmart.functions.money import line_amount, rounded_ratio
from tillmart.functions.rules import register_sql_functions
from tillmart.functions.values import file_date, finite, parse_compact_date, parse_value


def assert_maps(spark, column_func, cases: dict, input_type: str = "string"):
    """Assert that `column_func` maps each input key in `cases` to its expected value."""
    result_df = literal_frame(
        spark, [(value,) for value in cases], f"x {input_type}"
    ).select(column_func(F.col("x")))
    assert dict(zip(cases, result_df.toArrow()[0].to_pylist(), strict=True)) == cases


@pytest.mark.parametrize(
    ("kind", "valid", "invalid"),
    [
        (
            "int",
            {"-7": -7, "007": 7},
            ["+7", "7.0", " 7", "7\n", "2147483648", "", "٧"],
        ),
        (
            "decimal(4,2)",
            {"1.005": Decimal("1.01"), "-1.005": Decimal("-1.01")},
            ["1e1", ".5", "5.", "99.995", "3,5"],
        ),
        ("boolean", {"true": True, "false": False}, ["TRUE", "1", "yes"]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025-1-1", "2025", "0000-01-01"],
        ),
        (
            "timestamp_ntz",
            {"2025-03-09 02:30:00": at("03-09 02:30")},
            ["2025-01-01 24:00:00", "2025-01-01T00:00:00"],
        ),
        (
            "timestamp",
            {"2025-07-01 00:00:00": datetime(2025, 7, 1, tzinfo=UTC)},
            ["2025-07-01"],
        ),
    ],
)
def test_parse_value_enforces_strict_formats(spark, kind, valid, invalid):
    assert_maps(
        spark,
        lambda col: parse_value(col, kind),
        valid | dict.fromkeys([*invalid, None]),
    )


def test_parses_partition_dates_and_compact_dates(spark):
    path_cases = {
        "a/dt=2025-09-01/f": date(2025, 9, 1),
        "a/dt=2025-13-01/f": None,
        "a/xdt=2025-09-01/f": None,
        "f": None,
    }
    assert_maps(spark, file_date, path_cases)
    assert_maps(
        spark,
        parse_compact_date,
        {"20250901": date(2025, 9, 1), "20250231": None, "2025-09-01": None},
    )


def test_non_finite_numbers_become_null(spark):
    assert_maps(
        spark,
        finite,
        {1.5: 1.5, float("inf"): None, float("-inf"): None, float("nan"): None},
        "double",
    )


def test_is_json_requires_exactly_one_valid_value(spark):
    valid = ['{"a": 1}', "[]", "null", "3", '"text"', ' {"a": 1, "a": 2} ']
    invalid = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        "1, 2",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        " ",
        "{}]",
    ]
    invalid += ['{"ad_id":"A"},{"ad_id":"B"}]', "{},null]"]
    assert_maps(
        spark, is_json, dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    )


def test_json_fields_parse_only_scalars_in_expected_format(spark):
    cases = {
        '{"s": "x", "n": 4, "d": 12345678.905}': ("x", 4, Decimal("12345678.91"), True),
        '{"s": 1.10, "n": "4", "d": "0.5"}': ("1.10", 4, Decimal("0.50"), True),
        '{"s": true, "n": 4.0, "d": 1e3}': ("true", None, None, True),
        '{"s": {"k": 1}, "n": [1], "d": 0.0001}': (None, None, Decimal("0.00"), True),
        '{"s": "{\\"k\\": 1.5}", "x": {"s": [1]}, "n": 2}': (
            '{"k": 1.5}',
            2,
            None,
            True,
        ),
        '{"s": "caf\\u00e9\\n\\ud83d\\ude10", "N": 1, "d": null}': (
            "café\n😐",
            None,
            None,
            True,
        ),
        "{}": (None, None, None, True),
        '{"s": "A", "d": 1.50, "x": {"k": 1, "k": 2}}': (
            "A",
            None,
            Decimal("1.50"),
            True,
        ),
        '{"s": "A", "s": "B", "n": {"k": 1, "k": 2}, "d": 1}': ("B", None, 1, True),
        '{"s": "A", "s": "B", "d": 1}': ("B", None, 1, True),
        '{"s": "A"},{"s": "B"}]': (None, None, None, False),
        '[{"s": "x"}]': (None, None, None, False),
        '{"s": "x"} trailing': (None, None, None, False),
        '{"s": "x", "n": "cut': (None, None, None, False),
        '"text"': (None, None, None, False),
        "": (None, None, None, False),
    }
    documents_df = literal_frame(spark, [(text,) for text in cases], "v string")
    parsed_df = with_json_fields(
        documents_df, "v", {"s": "string", "n": "int", "d": "decimal(12,2)"}
    )
    assert {row.v: tuple(row[1:]) for row in parsed_df.collect()} == cases


def test_timestamp_ntz_functions_ignore_dst_gap(spark):
    dst_gap_ts = at("03-09 02:30:59")
    assert_maps(
        spark, times.hour_start, {dst_gap_ts: at("03-09 02:00")}, "timestamp_ntz"
    )
    end_ts = times.timestamp_ntz_literal(at("03-09 03:31:00"))
    assert_maps(
        spark,
        lambda start_ts: times.minutes_between(start_ts, end_ts),
        {dst_gap_ts: 61},
        "timestamp_ntz",
    )


def test_version_key_uses_millisecond_precision(spark):
    for timestamp, formatted_time in [
        (at("03-09 02:30"), "02:30:00.000"),
        (at("03-09 02:30:00.120999"), "02:30:00.120"),
    ]:
        expected = hash_key(F.lit(f"k|2025-03-09 {formatted_time}"))
        assert (
            spark.range(1)
            .select(
                version_key(F.lit("k"), times.timestamp_ntz_literal(timestamp))
                == expected
            )
            .first()[0]
        )


def test_ratios_round_half_away_from_zero_without_double_rounding(spark):
    cases = {
        8: Decimal("0.13"),
        -8: Decimal("-0.13"),
        3: Decimal("0.33"),
        0: None,
        None: None,
    }
    assert_maps(
        spark, lambda divisor: rounded_ratio(F.lit(1), divisor, 2), cases, "bigint"
    )
    below_half_case = {2 * 10**15 + 1: Decimal(0)}
    assert_maps(
        spark,
        lambda divisor: rounded_ratio(F.lit(10**15), divisor, 0),
        below_half_case,
        "bigint",
    )


def test_line_amount_is_null_on_decimal_overflow(spark):
    assert_maps(
        spark,
        line_amount,
        {Decimal("0.005"): Decimal("0.01"), Decimal(10**12): None},
        "decimal(24,4)",
    )


def test_registered_functions_are_callable_from_sql(spark):
    register_sql_functions(spark)
    phone_cases = {
        "(000) 12-34": "+0001234",
        "+0001234": "+0001234",
        "none given": None,
        None: None,
    }
    assert_maps(spark, lambda _: F.expr("normalize_phone(x)"), phone_cases)
    assert tuple(spark.sql("SELECT margin_pct(3, 1), margin_pct(0, 1)").first()) == (
        Decimal("0.6667"),
        None,
    )
