"""Edge-case tests for column expressions. The malformed values are synthetic."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.functions import col

from staymart.functions import months, parsing, ratios

CENT = Decimal("0.01")


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def evaluate(spark, request):
    """Return a helper that evaluates an expression on each input, with and without ANSI mode."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def evaluate_expression(expression, inputs, schema="text string") -> dict:
        rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
        df = session.createDataFrame(rows, schema)
        results = df.select(expression(*map(col, df.columns))).collect()
        return {value: result for value, (result,) in zip(inputs, results)}

    return evaluate_expression


def test_null_tokens_require_exact_match(evaluate):
    cases = {
        "\\N": None,
        "NULL": None,
        "NUL": None,
        "": None,
        "null": "null",
        " ": " ",
        None: None,
    }
    assert evaluate(parsing.without_null_tokens, cases) == cases


def test_integer_parsing_rounds_half_away_from_zero(evaluate):
    cases = {"7": 7, "007": 7, "2.5": 3, "-2.5": -3, "0.8": 1, "-0.4": 0, None: None}
    cases |= {"0.4" + "9" * 50: 0, "9" * 18 + ".5": 10**18, "9" * 18: 10**18 - 1}
    assert evaluate(parsing.whole_number, cases) == cases


def test_number_validation_is_stricter_than_spark_cast(evaluate):
    malformed = [
        "$12",
        "n/a",
        " 5",
        "5\n",
        "+5",
        "1e3",
        "5.",
        ".5",
        "1,200",
        "9" * 19,
        "٥",
    ]
    cases = dict.fromkeys(malformed, True) | {"-5.25": False, None: False}
    assert evaluate(parsing.is_malformed_number, cases) == cases


def test_parses_day_first_dates(evaluate):
    invalid_dates = [
        "31/2/2009",
        "29/2/2019",
        "7/23/2016",
        "4/5/17",
        "1/1/0000",
        "0/1/2010",
    ]
    invalid_dates += ["2014-06-09", " 3/9/2009", "3/9/2009\n", "3/9/2009 10:00", None]
    cases = dict.fromkeys(invalid_dates) | dict.fromkeys(
        ["3/9/2009", "03/09/2009"], date(2009, 9, 3)
    )
    assert evaluate(parsing.day_first_date, cases) == cases


def test_validates_month_labels(evaluate):
    cases = dict.fromkeys(
        ["00_2020", "13_2020", "5_2020_", "01_20201", "01_2020\n", ""], False
    )
    cases |= {"01_2020": True, "12_0999": True}
    assert evaluate(months.is_valid_month, cases) == cases


def test_month_indexes_are_consecutive_across_years(evaluate):
    cases = {"11_2020": "12_2020", "12_2020": "01_2021", "12_0998": "01_0999"}
    assert (
        evaluate(lambda label: months.month_label(months.month_index(label) + 1), cases)
        == cases
    )


def test_weeks_start_on_monday(evaluate):
    cases = {date(2020, 1, 5): date(2019, 12, 30), date(2020, 1, 6): date(2020, 1, 6)}
    assert evaluate(months.week_start, cases, "day date") == cases


def test_formats_percentages(evaluate):
    cases = {
        (-1, 8): "-13%",
        (1, 8): "13%",
        (-1, 300): "0%",
        (5, 0): None,
        (5, None): None,
    }
    assert evaluate(ratios.percent_text, cases, "part long, whole long") == cases


def test_ratio_rounding_is_exact_at_ties_and_beyond_64_bits(evaluate):
    rng = random.Random(0)
    pairs = [
        (201, 200),
        (-201, 200),
        (2300, 160),
        (4_999_999, 10**9),
        (10**36 + 5, 10**9),
    ]
    pairs += [
        (rng.randint(-(10**n), 10**n), rng.randint(1, 400)) for n in [*range(30)] * 20
    ]
    with localcontext(prec=60):
        cases = {
            (Decimal(numerator), denominator): float(
                (Decimal(numerator) / denominator).quantize(CENT, ROUND_HALF_UP)
            )
            for numerator, denominator in pairs
        }
    cases[Decimal(1), 0] = None
    assert (
        evaluate(ratios.rounded_ratio, cases, "top decimal(38,0), bottom long") == cases
    )
