"""Tests for column expressions, checked against exact arithmetic and hand-written cases."""

import math
import random
import unicodedata
from datetime import datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from marketlake.functions.addresses import normalize_text, normalize_zip
from marketlake.functions.dates import format_timestamp, month_label
from marketlake.functions.exact import amount, cents, rounded_divide, percent
from marketlake.functions.geography import (
    EARTH_RADIUS_KM,
    STATES,
    distance_km,
    region_of,
)
from marketlake.functions.labels import bucketize
from marketlake.functions.parsing import infer_type, parse_as, parse_review_score
from tests.support import make_dataframe, session_settings


def evaluate(spark, expression, type_name, values):
    """Evaluate ``expression`` with ``values`` as column ``x`` and return a dict mapping each value to its result."""
    return dict(
        make_dataframe(spark, f"x {type_name}", zip(values))
        .select("x", expression)
        .collect()
    )


def round_half_away_from_zero(value: Fraction) -> int:
    magnitude = math.floor(abs(value) + Fraction(1, 2))
    return -magnitude if value < 0 else magnitude


def test_cents_round_trip_through_double(spark):
    rng = random.Random(1)
    totals = [
        29,
        115,
        -1001,
        0,
        *(rng.randrange(-(10**13), 10**13) for _ in range(500)),
    ]
    assert evaluate(spark, cents(amount("x")), "bigint", totals) == {
        total: total for total in totals
    }


def test_rounded_divide_rounds_half_away_from_zero(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(-25, 26)
        for denominator in range(-6, 7)
    ]
    results = make_dataframe(spark, "top bigint, bottom bigint", pairs).select(
        "*", rounded_divide("top", "bottom")
    )
    for numerator, denominator, result in results.collect():
        assert result == (
            round_half_away_from_zero(Fraction(numerator, denominator))
            if denominator
            else None
        ), (numerator, denominator)


def test_percentages_of_very_large_totals_do_not_overflow(spark):
    totals = make_dataframe(
        spark, "part bigint, whole bigint", [(3 * 10**18, 9 * 10**18)]
    )
    assert totals.select(percent("part", "whole")).first()[0] == 33.33


# The unparseable strings below are synthetic test data.
@pytest.mark.parametrize(
    ("type_name", "readable", "unreadable"),
    [
        (
            "int",
            {"7": 7, "+07": 7, "-2147483648": -(2**31)},
            ["2147483648", "7.0", " 7", "7\n", "７", "", None],
        ),
        (
            "double",
            {"1.5": 1.5, "-.5": -0.5, "3.": 3.0},
            ["1e3", "NaN", "Infinity", "1,5", "1d", "."],
        ),
        (
            "timestamp_ntz",
            {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)},
            [
                "2023-02-29 00:00:00",
                "2024-02-29",
                "2024-02-29T00:00:00",
                "2024-02-29 24:00:00",
            ],
        ),
    ],
)
def test_parse_as_enforces_strict_formats(spark, type_name, readable, unreadable):
    expected = readable | dict.fromkeys(unreadable)
    assert evaluate(spark, parse_as("x", type_name), "string", expected) == expected


def test_infer_type_returns_narrowest_matching_type(spark):
    values_by_type = {
        "int": ["007", "+1", "-2147483648"],
        "bigint": ["2147483648"],
        "double": ["1.", ".5", "-2.0", "9223372036854775808"],
        "timestamp_ntz": ["2024-02-29 23:59:59"],
        "string": ["2023-02-29 00:00:00", "2024-02-29", " 1", "1e3", "NaN", ".", "-"],
    }
    expected = {
        value: type_name
        for type_name in values_by_type
        for value in values_by_type[type_name]
    }
    assert evaluate(spark, infer_type("x"), "string", expected) == expected


def test_parse_review_score_accepts_padded_and_out_of_range_values(spark):
    expected = {
        " 5": 5,
        "03 ": 3,
        "-1": -1,
        "17": 17,
        "4,5": None,
        "\t5": None,
        "cinco": None,
        "": None,
    }
    assert evaluate(spark, parse_review_score("x"), "string", expected) == expected


def test_normalize_zip_returns_five_digits_or_null(spark):
    expected = {
        "1037": "01037",
        " 01037-123 ": "01037",
        "7": "00007",
        "123456": None,
        "-123": None,
        "0103a": None,
    }
    assert evaluate(spark, normalize_zip("x"), "string", expected) == expected


def test_normalize_text_strips_composed_and_decomposed_accents(spark):
    expected = {
        unicodedata.normalize(form, " São  Tomé, POÇO "): "Sao  Tome, POCO"
        for form in ("NFC", "NFD")
    }
    expected |= {"ø ß Æ ÷": "ø ß Æ ÷", None: None}
    assert evaluate(spark, normalize_text("x"), "string", expected) == expected
    assert (
        evaluate(spark, normalize_text(normalize_text("x")), "string", expected)
        == expected
    )


def test_timestamp_formatting_ignores_session_time_zone(spark):
    dst_gap_timestamp = datetime(2023, 10, 1, 0, 30, 0, 250_000)
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Asuncion"}):
        labels = F.array(month_label("x"), format_timestamp("x"))
        (result,) = evaluate(
            spark, labels, "timestamp_ntz", [dst_gap_timestamp]
        ).values()
    assert result == ["2023-10", "2023-10-01 00:30:00"]


def test_region_of_maps_all_states_and_no_invalid_codes(spark):
    regions = evaluate(spark, region_of("x"), "string", [*STATES, "sp", "XX", None])
    assert len(set(STATES)) == 27
    assert {state for state, region in regions.items() if region} == set(STATES)


def test_distance_km_returns_great_circle_distance(spark):
    distances = evaluate(
        spark,
        distance_km(F.lit(0), F.lit(0), F.lit(0), "x"),
        "double",
        [0.0, 90.0, 180.0, None],
    )
    half_circumference = math.pi * EARTH_RADIUS_KM
    assert distances == pytest.approx(
        {0.0: 0, 90.0: half_circumference / 2, 180.0: half_circumference, None: None}
    )


def test_bucketize_assigns_boundary_values_to_upper_bucket(spark):
    expected = {2.99: "low", 3.0: "middle", 3.99: "middle", 4.0: "high", None: None}
    assert (
        evaluate(
            spark, bucketize("x", [3, 4], ["low", "middle", "high"]), "double", expected
        )
        == expected
    )
