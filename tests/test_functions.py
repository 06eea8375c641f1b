"""Unit tests for column expressions. All malformed strings are synthetic test data."""

from datetime import date, datetime

from pyspark.sql.functions import sha2

from duebook.frames import create_df_from_tuples
from duebook.functions import dates, numbers, text
from duebook.functions.tasks import is_overdue
from tests.builders import DAY, july
from tests.comparison import to_sorted_tuples


def evaluate(spark, expression, inputs, schema="x string") -> dict:
    rows = [
        (index, *(value if isinstance(value, tuple) else [value]))
        for index, value in enumerate(inputs)
    ]
    results = to_sorted_tuples(
        create_df_from_tuples(spark, rows, f"number int, {schema}").select(
            "number", expression.alias("result")
        )
    )
    return dict(zip(inputs, [result for _, result in results]))


def test_parse_date_accepts_only_complete_valid_dates(spark):
    valid_cases = {
        "2026-07-01": july(1),
        "2026-7-1": july(1),
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
    }
    invalid_inputs = [
        None,
        "",
        "soon",
        "2026",
        "2026-07",
        "2026-02-30",
        "0000-01-01",
        "26-07-01",
        "+2026-07-01",
    ]
    invalid_inputs += [
        " 2026-07-01",
        "2026-07-01\n",
        "2026-07-01T10:00:00Z",
        "2026-007-01",
        "２０２６-07-01",
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate(spark, dates.parse_date("x"), expected) == expected


def test_parse_timestamp_requires_timezone_and_preserves_microseconds(spark):
    valid_cases = {
        "2026-06-01T10:00:00Z": datetime(2026, 6, 1, 10),
        "2026-06-01T13:00:00.987654+03:00": datetime(2026, 6, 1, 10, 0, 0, 987654),
        "2026-06-01T10:00:00.5-18:00": datetime(2026, 6, 2, 4, 0, 0, 500000),
    }
    invalid_inputs = [
        None,
        "",
        "2026-06-01",
        "2026-06-01T10:00:00",
        "2026-06-01 10:00:00Z",
        "2026-06-01T10:00Z",
    ]
    invalid_inputs += [
        "2026-06-01T24:00:00Z",
        "2026-06-01T10:00:60Z",
        "2026-06-31T10:00:00Z",
        "2026-06-01T10:00:00+18:01",
    ]
    invalid_inputs += [
        "2026-06-01T10:00:00.Z",
        "2026-06-01T10:00:00.1234567Z",
        "2026-06-01T10:00:00Z\n",
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate(spark, dates.parse_timestamp("x"), expected) == expected


def test_timestamps_are_floored_in_utc_before_and_after_epoch(spark):
    timestamps = ["2026-07-01T00:10:59.999999Z", "1969-12-31T23:59:59.5Z"]

    def truncate_with(truncate_fn):
        return list(
            evaluate(
                spark, truncate_fn(dates.parse_timestamp("x")), timestamps
            ).values()
        )

    assert truncate_with(dates.whole_seconds) == [
        datetime(2026, 7, 1, 0, 10, 59),
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    assert truncate_with(dates.utc_hour) == [
        datetime(2026, 7, 1),
        datetime(1969, 12, 31, 23),
    ]
    assert truncate_with(dates.utc_date) == [july(1), date(1969, 12, 31)]


def test_weeks_start_on_monday(spark):
    expected = {july(5): date(2026, 6, 29), july(6): july(6), july(12): july(6)}
    assert evaluate(spark, dates.week_start("x"), expected, "x date") == expected


def test_is_overdue_requires_open_task_due_strictly_before_reference_date(spark):
    expected = {
        (july(14), "todo"): True,
        (july(14), "Done"): True,
        (july(14), ""): True,
        (july(14), "done"): False,
        (july(14), None): False,
        (DAY, "todo"): False,
        (july(16), "todo"): False,
        (None, "todo"): False,
    }
    assert (
        evaluate(spark, is_overdue(DAY), expected, "due_date date, status string")
        == expected
    )


def test_doubles_are_cast_to_integers_only_when_exact(spark):
    inexact_inputs = [None, float("nan"), float("inf"), 1.5, 2.0**53, -1e300]
    expected = {7.0: 7, -3.0: -3, 2.0**53 - 1: 2**53 - 1} | dict.fromkeys(
        inexact_inputs
    )
    assert evaluate(spark, numbers.exact_integer("x"), expected, "x double") == expected


def test_floor_division_is_exact_for_64_bit_integers(spark):
    expected = {
        dividend: dividend // 10 for dividend in (0, 9, 10, -1, -10, -11, 2**63 - 1)
    }
    assert (
        evaluate(spark, numbers.floor_divide("x", 10), expected, "x bigint") == expected
    )


def test_distinct_strings_have_distinct_comparison_keys(spark):
    long_text = "x" * 50_000
    digest = evaluate(spark, sha2("x", 256), [long_text])[long_text]
    comparison_keys = evaluate(
        spark,
        text.comparison_key("x"),
        [None, "", "x", long_text, long_text + " ", digest],
    )
    assert len(set(comparison_keys.values())) == len(comparison_keys)
    assert (comparison_keys[None], comparison_keys[""]) == (None, "")


def test_distinct_words_tokenizes_unicode_text_without_truncation(spark):
    sentence = "fix fix\ncafé 計画 " + "... " * 10_000 + "end"
    assert evaluate(spark, text.distinct_words("x"), [sentence]) == {
        sentence: ["fix", "café", "計画", "end"]
    }
