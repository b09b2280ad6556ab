from datetime import date, datetime
from decimal import Decimal
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_rows
from tillhouse.functions import dates, numbers, parsing, text
from tillhouse.functions.keys import NULL_KEY_PART, surrogate_key
from tillhouse.operators.frames import create_literal_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function's output for each input value or tuple."""

    def assert_outputs(column_fn, cases: dict, schema: str = "value string") -> None:
        rows = [args if isinstance(args, tuple) else (args,) for args in cases]
        input_df = create_literal_df(spark, rows, schema)
        results = collect_rows(
            input_df.select(column_fn(*map(F.col, input_df.columns)))
        )
        assert {
            args: result for args, (result,) in zip(cases, results, strict=True)
        } == cases

    return assert_outputs


def test_read_number_returns_exact_decimal_or_null(check):
    invalid_inputs = [
        None,
        "",
        "n/a",
        "12,50",
        "1e3",
        "+1",
        "1.",
        ".5",
        "1" * 10,
        "1\n",
        "\t1",
        "١",
    ]
    valid_cases = {
        value: Decimal(value)
        for value in [" 7.5 ", "-0.000001", "999999999.999999", "007"]
    }
    check(parsing.read_number, {**dict.fromkeys(invalid_inputs), **valid_cases})


def test_whole_numbers_round_half_away_from_zero(check):
    cases = {
        "02": 2,
        "2.0": 2,
        "1.5": 2,
        "2.5": 3,
        "-2.5": -3,
        "0.499999": 0,
        "x": None,
    }
    check(parsing.read_whole_number, {**cases, "999999999.5": 1_000_000_000})


def test_read_timestamp_returns_null_for_invalid_or_incomplete_input(check):
    invalid_inputs = [
        "2018-02-30",
        "2018-7-1",
        "2018-03-01 24:00:00",
        "2018-03-01 23:59:60",
        "now",
    ]
    check(
        parsing.read_timestamp,
        {
            **dict.fromkeys(
                [*invalid_inputs, "2018-03-01 10:00:00Z", "2018-03-01 10:00", "", None]
            ),
            " 2016-02-29T23:59:59 ": datetime(2016, 2, 29, 23, 59, 59),
            "2017-10-15": datetime(2017, 10, 15),
        },
    )


def test_parse_json_document_keeps_non_string_values_as_json_text(check):
    cases = {'{"a": "\\u00e9"}': "é"} | {
        f'{{"a": {json}}}': json for json in ("7", "[1]", "true")
    }
    null_cases = [
        '{"a": null}',
        '{"A": "x"}',
        "{'a': 'x'}",
        '[{"a": "x"}]',
        '{"a": "x"',
        "",
        None,
    ]
    check(
        lambda col: parsing.parse_json_document(col)["a"],
        {**cases, **dict.fromkeys(null_cases)},
    )


def test_place_name_capitalizes_only_after_spaces_and_hyphens(check):
    cases = {
        " SÃO  JOÃO d'oeste-mirim ": "São  João D'oeste-Mirim",
        "-é-": "-É-",
        " ": "",
    }
    check(text.place_name, {**cases, None: None})


def test_zip_prefix_pads_or_truncates_to_five_characters(check):
    check(
        text.zip_prefix, {"123": "00123", "": "00000", "1234567": "12345", None: None}
    )


def test_hours_crossed_counts_hour_boundaries(check):
    cases = {
        ("2018-01-01 10:59:00", "2018-01-01 12:01:00"): 2,
        ("2018-01-02 00:00:00", "2018-01-01 23:59:59"): -1,
        ("2017-10-14 23:00:00", "2017-10-15 02:00:00"): 3,
        (None, "2018-01-01 00:00:00"): None,
    }
    check(dates.hours_crossed, cases, "a timestamp_ntz, b timestamp_ntz")


def test_hour_start_ignores_session_time_zone(check):
    check(
        dates.hour_start,
        {"2017-10-15 00:59:59": datetime(2017, 10, 15)},
        "a timestamp_ntz",
    )


def test_day_of_week_starts_at_zero_on_sunday(check):
    check(dates.day_of_week, {date(2018, 7, 1): 0, date(2018, 7, 7): 6}, "a date")


def test_ratio_returns_zero_for_zero_denominator_or_null_numerator(check):
    check(numbers.ratio, {(1, 4): 0.25, (1, 0): 0.0, (None, 2): 0.0}, "a int, b int")


def test_amounts_per_unit_round_half_away_from_zero(check):
    cases = {("2.01", 2): "1.01", ("-2.01", 2): "-1.01", ("5.00", 0): "0"}
    just_below_half_a_cent = {("50000000.00", 10_000_000_001): "0"}
    expected = {
        args: Decimal(value) for args, value in (cases | just_below_half_a_cent).items()
    }
    check(numbers.money_per, expected, "total decimal(18,2), units bigint")


def test_currency_conversions(check):
    amount_schema = "amount decimal(18,2)"
    check(numbers.to_cents, {"12.34": 1234, "-0.01": -1}, amount_schema)
    check(numbers.from_cents, {1234: Decimal("12.34")}, "cents bigint")
    check(
        numbers.to_usd,
        {"0.03": Decimal("0.01"), "-10.02": Decimal("-2.00")},
        amount_schema,
    )
    formatted_amounts = {"1234.5": "R$ 1,234.50", "0": "R$ 0.00", "-7.9": "R$ -7.90"}
    check(numbers.currency_text, formatted_amounts, amount_schema)


def test_surrogate_key_distinguishes_null_from_empty_string(check):
    hash_inputs = {("a", 1): "a-1", ("", 1): "-1", (None, 1): f"{NULL_KEY_PART}-1"}
    expected = {
        args: md5(hash_input.encode()).hexdigest()
        for args, hash_input in hash_inputs.items()
    }
    check(lambda *_: surrogate_key("a", "b"), expected, "a string, b int")
