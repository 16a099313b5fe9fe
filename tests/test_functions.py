"""Tests for column expressions, compared with Python's string, number and date handling."""

import math
from datetime import date, datetime, timezone
from statistics import NormalDist

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartilha.functions import keys, literacy, numbers, times
from cartilha.operators.small import small_table
from tests.support import NAN, collect_rows, utc


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = small_table(spark, [(value,) for value in values], f"x {data_type}")
    return [value for (value,) in collect_rows(df.select(column_fn("x")))]


def test_municipality_keys_are_zero_padded_without_truncation(spark):
    raw_keys = ["123", "3550308", "12345678", "-12", "+", "", "\t42 ", None]
    expected = [
        "0000123",
        "3550308",
        "12345678",
        "-000012",
        "+000000",
        "0000000",
        "0000042",
        None,
    ]
    assert evaluate(spark, keys.municipality_key, raw_keys) == expected
    assert evaluate(spark, keys.municipality_key, [42], "long") == ["0000042"]


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.text(keys.WHITESPACE + "+-019aZçß​😀", max_size=10), min_size=40))
def test_key_normalization_matches_python_and_is_idempotent(spark, raw_keys):
    municipalities = [text.strip().zfill(7) for text in raw_keys]
    states = [text.strip().upper() for text in raw_keys]
    assert (
        evaluate(spark, keys.municipality_key, raw_keys + municipalities)
        == municipalities * 2
    )
    assert evaluate(spark, keys.state_key, raw_keys + states) == states * 2


def test_rate_rounding_matches_numpy(spark):
    counts = [(k, n) for n in (*range(1, 130), 4000) for k in range(n + 1)]
    rates_df = small_table(spark, counts, "k long, n long").select(
        numbers.rounded_percent("k", "n")
    )
    rates_by_counts = {
        pair: rate for pair, (rate,) in zip(counts, collect_rows(rates_df))
    }
    assert rates_by_counts == {(k, n): np.round(k / n * 100, 2) for k, n in counts}
    assert [rates_by_counts[pair] for pair in [(1, 32), (23, 4000), (49, 4000)]] == [
        3.12,
        0.57,
        1.23,
    ]


def test_handles_null_nan_and_infinity(spark):
    values = [1.5, NAN, math.inf, -math.inf, None]
    assert evaluate(spark, numbers.finite, values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]
    actual = evaluate(spark, numbers.nan_to_null, values, "double")
    assert actual == [1.5, None, math.inf, -math.inf, None]


def test_normal_cdf_matches_python(spark):
    z_scores = np.linspace(-9, 9, 181).tolist()
    expected = [NormalDist().cdf(z) for z in z_scores]
    probabilities = evaluate(spark, numbers.normal_cdf, z_scores, "double")
    assert probabilities == pytest.approx(expected, abs=1e-7)


def test_day_and_hour_truncation_uses_utc(spark):
    timestamps = [
        datetime.fromisoformat("2024-01-01T23:30:00-03:00"),
        utc("1969-12-31T23:59:59.500"),
    ]
    assert evaluate(spark, times.utc_day, timestamps, "timestamp") == [
        "2024-01-02",
        "1969-12-31",
    ]
    hours = evaluate(
        spark, lambda x: times.period_start(x, times.HOUR), timestamps, "timestamp"
    )
    assert hours == [utc("2024-01-02T02:00:00"), utc("1969-12-31T23:00:00")]


def test_event_time_parsing(spark):
    valid = {
        "2026-11-05T10:00:00Z": "2026-11-05T10:00:00",
        "2026-11-05T22:00:00.000001-03:00": "2026-11-06T01:00:00.000001",
        "2024-02-29T00:00:00.5+23:59": "2024-02-28T00:01:00.500",
        "2026-11-05T10:00:00-00:30": "2026-11-05T10:30:00",
    }
    invalid = [
        "2026-02-29T10:00:00Z",
        "2026-11-05T10:00:60Z",
        "2026-11-05T24:00:00Z",
        "0000-01-01T00:00:00Z",
        "2026-11-05T10:00:00+24:00",
        "2026-11-05T10:00:00.1234567Z",
        "2026-11-05T10:00:00",
        "2026-11-05t10:00:00z",
        "2026-11-05T10:00:00Z\n",
        "2026-11-05",
        "ontem",
        "",
        None,
    ]
    parsed = evaluate(spark, times.parse_event_time, [*valid, *invalid])
    assert parsed == [*map(utc, valid.values()), *[None] * len(invalid)]


def test_run_day_defaults_to_today_and_rejects_invalid_dates():
    before = datetime.now(timezone.utc).date().isoformat()
    assert before <= times.run_day() <= datetime.now(timezone.utc).date().isoformat()
    assert times.run_day(date(2026, 1, 2)) == "2026-01-02"
    with pytest.raises(ValueError):
        times.run_day("../2026-01-02")


def test_target_columns_are_found_by_name():
    columns = [
        "meta_alfabetizacao_2031",
        "ano",
        "meta_alfabetizacao_x",
        "meta_alfabetizacao_2024",
    ]
    assert list(literacy.get_target_columns(columns)) == [2024, 2031]
