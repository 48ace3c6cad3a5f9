"""Boundary tests for scalar column functions. Malformed strings are synthetic test data."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from feira.functions import numbers, places, products, quoted, times
from tests.shops import parse_timestamp


@pytest.fixture
def evaluate(strained):
    """Return a helper that applies a column function to typed rows in a non-UTC session."""

    def apply(column_fn, dtypes: list[str], rows: list) -> list:
        columns = [f"value_{index}" for index in range(len(dtypes))]
        schema = ", ".join(map(" ".join, zip(columns, dtypes)))
        input_rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        result_df = strained.createDataFrame(input_rows, schema).select(
            column_fn(*columns)
        )
        return [result for (result,) in result_df.collect()]

    return apply


def test_parse_time_accepts_valid_timestamps_including_dst_gaps(evaluate):
    inputs = ["2016-02-29 23:59:59", "2017-10-15 00:30:00", "0001-01-01 00:00:00"]
    assert evaluate(times.parse_time, ["string"], inputs) == [
        parse_timestamp(text) for text in inputs
    ]


def test_parse_time_returns_null_for_invalid_timestamps(evaluate):
    inputs = [
        "2017-02-29 00:00:00",
        "2017-03-01 24:00:00",
        "2017-03-01 10:60:00",
        "0000-01-01 00:00:00",
        "2017-03-01 10:00:00 ",
        "2017-03-01 10:00:00Z",
        "2017-03-01 10:00:0Z",
        "2017-03-01 10:00:0.",
        "2017-03-01 10:00:5 ",
        "2017-03-01T10:00:00",
        "+017-03-01 10:00:00",
        "2017-03-01 1:00:00",
        "２017-03-01 10:00:00",
        "",
        None,
    ]
    assert evaluate(times.parse_time, ["string"], inputs) == [None] * len(inputs)


def test_elapsed_days_are_floored_not_truncated(evaluate):
    start = parse_timestamp("2017-10-14 12:00:00")
    ends = [
        "2017-10-14 11:00",
        "2017-10-15 11:59:59",
        "2017-10-15 12:00",
        "2017-10-13 12:00",
    ]
    rows = [*((start, parse_timestamp(end)) for end in ends), (start, None)]
    assert evaluate(times.elapsed_days, ["timestamp_ntz"] * 2, rows) == [
        -1,
        0,
        1,
        -1,
        None,
    ]


def test_seasons_follow_southern_hemisphere(evaluate):
    dates = [date(2017, month, 1) for month in (2, 3, 6, 11, 12)]
    expected = ["Verano", "Otoño", "Invierno", "Primavera", "Verano"]
    assert evaluate(times.season, ["date"], dates) == expected


def test_timestamp_literal_ignores_session_timezone(strained):
    timestamp = datetime(2017, 10, 15, 0, 30, 0, 250)
    assert strained.range(1).select(times.timestamp(timestamp)).first()[0] == timestamp


def test_city_normalization_trims_unicode_whitespace(evaluate):
    cities = ["\t São  Paulo\u00a0\r\n", "\u2003ÁGUA\u3000", " \n", "\u200bx", None]
    expected = ["são  paulo", "água", "", "\u200bx", None]
    assert evaluate(places.normal_city, ["string"], cities) == expected


def test_region_lookup_requires_exact_state_code(evaluate):
    regions = evaluate(
        places.region, ["string"], ["ES", "SC", "MA", "DF", "AC", "SP ", "XX", None]
    )
    assert regions == [
        "Sudeste",
        "Sur",
        "Nordeste",
        "Centro-Oeste",
        "Norte",
        *["Desconocido"] * 3,
    ]


def test_zip_codes_are_zero_padded_without_truncation(evaluate):
    padded = evaluate(
        places.padded_zip, ["string"], ["1310", "01310", "1234567", "", None]
    )
    assert padded == ["01310", "01310", "1234567", "00000", None]


def test_coordinates_round_half_away_from_zero_and_require_plain_decimals(evaluate):
    expected = {
        "-23.000000005": Decimal("-23.00000001"),
        "23.000000004" + "9" * 60: Decimal("23"),
        "0" * 50 + "7": Decimal("7"),
        "999.999999994": Decimal("999.99999999"),
        **dict.fromkeys(
            ["999.999999995", "9" * 50, "1,5", "1e2", "+1", ".5", "5.", " 1", "1\n"]
        ),
    }
    assert evaluate(places.parse_coordinate, ["string"], list(expected)) == list(
        expected.values()
    )


def test_great_circle_distance(evaluate):
    rows = [(0.0, 0.0, 0.0, 90.0), (12.3, 45.6, -12.3, -134.4), (1.0, 1.0, 1.0, 1.0)]
    distances = evaluate(
        places.great_circle_km, ["double"] * 4, [*rows, (None, 1.0, 1.0, 1.0)]
    )
    assert distances == [pytest.approx(10007.543), pytest.approx(20015.087), 0, None]


def test_size_class_boundaries(evaluate):
    classes = evaluate(products.size_class, ["int"], [0, -1, 499, 500, 1999, 2000])
    assert classes == [
        "desconocido",
        "pequeno",
        "pequeno",
        "mediano",
        "mediano",
        "grande",
    ]


def test_volume_is_exact_or_null_on_bigint_overflow(evaluate):
    max_int = 2**31 - 1
    sizes = [
        (2000, 2000, 2000),
        (max_int, max_int, 2),
        (max_int, max_int, 3),
        (max_int, max_int, 0),
    ]
    assert evaluate(products.volume, ["int"] * 3, sizes) == [
        8 * 10**9,
        2 * max_int**2,
        None,
        0,
    ]


def test_percent_rounds_half_away_from_zero(evaluate):
    fractions = [(29, 20_000), (-29, 20_000), (29 * 10**9 - 1, 2 * 10**13), (1, 0)]
    expected = [Decimal("0.15"), Decimal("-0.15"), Decimal("0.14"), None]
    assert evaluate(numbers.percent, ["bigint"] * 2, fractions) == expected


def test_quoted_string_round_trips_through_sql(spark):
    text = "it's \\d 'a' \\"
    assert spark.sql(f"SELECT {quoted(text)}").first()[0] == text
