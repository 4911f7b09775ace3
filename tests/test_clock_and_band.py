from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import col, timestamp_micros

from moodwire.functions import clock
from moodwire.functions.sentiment import DEFAULT_BAND, NeutralBand


def test_band_is_inclusive_and_labels_nan_negative(frame):
    scores = frame(
        [(-0.21,), (-0.2,), (0.0,), (0.3,), (0.31,), (math.nan,), (math.inf,)],
        "score double",
    )
    labels = [
        row[0] for row in scores.select(DEFAULT_BAND.label(col("score"))).collect()
    ]
    assert labels == [
        "Negative",
        "Neutral",
        "Neutral",
        "Neutral",
        "Positive",
        "Negative",
        "Positive",
    ]


@pytest.mark.parametrize(
    "thresholds", [(None, 0.3), (-0.2, None), (0.3, -0.2), (math.nan, 0.3)]
)
def test_band_rejects_missing_or_inverted_thresholds(thresholds):
    with pytest.raises(ValueError):
        NeutralBand(*thresholds)


def test_time_buckets_round_down_before_and_after_epoch(frame):
    timestamp = timestamp_micros("micros")
    df = frame([(-1,), (0,), (3_599_999_999,), (3_600_000_000,)], "micros bigint")
    actual = df.select(clock.epoch_hour(timestamp), clock.batch_no(timestamp)).collect()
    assert actual == [(-1, -1), (0, 0), (0, 239), (1, 240)]


def test_hour_labels_use_utc_regardless_of_session_time_zone(spark):
    non_utc_session = spark.newSession()
    non_utc_session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    labels = (
        non_utc_session.range(483_839, 483_841)
        .select(clock.hour_label(col("id")))
        .collect()
    )
    assert [row.hour_label for row in labels] == [
        "2025-03-12 - 23:00 to 0:00",
        "2025-03-13 - 0:00 to 1:00",
    ]


def test_hour_labels_use_explicit_time_zone(spark):
    label = (
        spark.range(483_840, 483_841)
        .select(clock.hour_label(col("id"), "America/New_York"))
        .first()[0]
    )
    assert label == "2025-03-12 - 20:00 to 21:00"
