"""Test conversion, scoring and labeling functions against hand-computed values."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from feedmart.functions import conversions, engagement, times
from feedmart.schemas import POSTS
from tests.helpers import parse_timestamp, make_dataframe, post


def apply_to_values(spark, function, values, data_type="string") -> dict:
    inputs = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(inputs.select("value", function(F.col("value"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_int_truncates_toward_zero_or_returns_null(spark, settings, ansi):
    valid_cases = {
        "30": 30,
        " 30 ": 30,
        "25.7": 25,
        "-25.7": -25,
        "-0.9": 0,
        "+7": 7,
        "007": 7,
    }
    edge_cases = {
        "2147483647.99999999999": 2**31 - 1,
        "-2147483648.5": -(2**31),
        ".5": 0,
        "5.": 5,
    }
    invalid_inputs = [
        None,
        "",
        ".",
        "n/a",
        "1.2k",
        "1,200",
        "1e3",
        "NaN",
        "2147483648",
        "3\n",
        "٣",
    ]
    expected = valid_cases | edge_cases | dict.fromkeys(invalid_inputs)
    with settings({"spark.sql.ansi.enabled": ansi}):
        assert apply_to_values(spark, conversions.to_int, expected) == expected


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamps_parse_as_utc_in_any_session_time_zone(spark, settings, zone):
    valid_cases = {
        "2024-03-10": parse_timestamp("2024-03-10T00:00"),
        "2024-03-10T02:30:00": parse_timestamp("2024-03-10T02:30"),
        "2024-03-10 02:30:00Z": parse_timestamp("2024-03-10T02:30"),
        "2024-03-10T02:30:00.25": parse_timestamp("2024-03-10T02:30:00.250"),
        "2024-03-10T02:30:00.1234567": parse_timestamp("2024-03-10T02:30:00.123456"),
        "2024-03-01T03:00:00+05:30": parse_timestamp("2024-02-29T21:30"),
        "2024-12-31T23:00:00-0500": parse_timestamp("2025-01-01T04:00"),
    }
    invalid_inputs = [
        *(
            None,
            "",
            "unknown",
            "now",
            "2024",
            "2024-03",
            "10:15:00",
            "31/03/2024 10:15",
        ),
        *(
            "2024-02-30",
            "2024-02-30T10:00:00+01:00",
            "0000-00-00 00:00:00",
            "2024-03-10T25:00:00",
        ),
        *(
            "2024-03-10T10:00:00+25:00",
            "2024-03-10+01:00",
            "2024-03-10T10:00:00 Europe/Oslo",
        ),
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    with settings({"spark.sql.session.timeZone": zone}):
        assert (
            apply_to_values(spark, conversions.to_utc_timestamp, expected) == expected
        )


def test_means_are_rounded_once_half_away_from_zero(spark):
    expected = {
        (41, 40): 1.03,
        (-41, 40): -1.03,
        (201, 200): 1.01,
        (1, 8): 0.13,
        (50, 10001): 0.0,
        (0, 0): 0.0,
        (2**63 - 1, 1): float(2**63),
    }
    schema = "struct<total long, size long>"
    means = apply_to_values(
        spark,
        lambda col: engagement.rounded_mean(col.total, col.size),
        expected,
        schema,
    )
    assert means == expected


def test_scores_do_not_overflow_32_bits(spark):
    posts = make_dataframe(
        spark, POSTS, [post(1, shares=1_000_000_000, like=5, comments_count=7)]
    )
    scores = posts.select(
        engagement.engagement_score(), engagement.slot_score()
    ).first()
    assert tuple(scores) == (3_000_000_017, 2_000_000_005)


def test_length_category_counts_characters_and_treats_null_as_long(spark):
    short = engagement.SHORT_POST
    medium = engagement.MEDIUM_POST
    long = engagement.LONG_POST
    expected = {"": short, "😀" * 49: short, "x" * 50: medium, "x" * 150: medium}
    expected |= {"x" * 151: long, None: long}
    assert (
        apply_to_values(
            spark, lambda t: engagement.length_category(length(t)), expected
        )
        == expected
    )


@pytest.mark.parametrize(
    ("counters", "reaction", "sentiment"),
    [
        ({"shares": 9, "comments_count": 9}, "None", "No Engagement"),
        ({"like": 2, "love": 2, "angry": 2}, "Love", "Positive"),
        ({"like": 2, "haha": 2}, "Like", "Positive"),
        ({"wow": 2, "haha": 2}, "Haha", "Funny / Sarcasm"),
        ({"wow": 2, "sad": 2}, "Wow", "Surprise / Shock"),
        ({"angry": 2, "sad": 2}, "Sad", "Sad / Empathetic"),
        ({"like": 2, "love": 2, "angry": 3}, "Angry", "Negative"),
    ],
)
def test_dominant_reaction_determines_sentiment(spark, counters, reaction, sentiment):
    labels = make_dataframe(spark, POSTS, [post(1, **counters)]).select(
        engagement.dominant_reaction("{}_reactions"),
        engagement.dominant_sentiment("{}_reactions"),
    )
    assert tuple(labels.first()) == (reaction, sentiment)


def test_calendar_expressions(spark):
    sunday = parse_timestamp("2024-03-31T23:59:59.999999")
    monday = parse_timestamp("2024-04-01T00:00")

    def evaluate(function):
        return list(
            apply_to_values(
                spark, function, [sunday, monday, None], "timestamp_ntz"
            ).values()
        )

    assert evaluate(times.weekday_name) == ["Sunday   ", "Monday   ", None]
    assert evaluate(lambda ts: times.weekday_name(ts, pad=False)) == [
        "Sunday",
        "Monday",
        None,
    ]
    assert evaluate(times.week_start) == [date(2024, 3, 25), date(2024, 4, 1), None]
    assert evaluate(times.month_start) == [date(2024, 3, 1), date(2024, 4, 1), None]
