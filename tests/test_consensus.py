"""Tests iterative feed consensus against a pandas reference implementation."""

import random

import pandas as pd
import pytest

from fuelcast.quality.queries import consensus_prices
from fuelcast.schemas import MARKET_KEYS
from tests.helpers import add_parquet_file, make_observation

STATION_DAY_KEY = [*MARKET_KEYS, "station_id", "effective_date"]
FEED = [*MARKET_KEYS, "source_api"]


def generate_conflicting_reports():
    """Generate reports in two markets from feeds of widely varying accuracy, plus one feed that overlaps no other."""
    rng = random.Random(1)
    noise_by_feed = {"PUMP": 0.01, "CARD": 0.05, "": 0.2, None: 0.5}
    rows = [make_observation("alone", 9, source_api="SIGN")]
    for i, feed in enumerate(rng.choices(list(noise_by_feed), k=400)):
        overrides = {
            "station_id": rng.choice(["a", "b", "", None]),
            "fuel_type": rng.choice(["GASOLINE", "DIESEL"]),
        }
        price = rng.gauss(6, noise_by_feed[feed])
        hours = rng.choice([8, 9])
        rows.append(
            make_observation(
                f"e{i}", rng.randrange(9), price, hours, source_api=feed, **overrides
            )
        )
    return rows


def test_weights_and_prices_match_reference_after_ten_iterations(spark, tmp_path):
    add_parquet_file(tmp_path, "observations", generate_conflicting_reports())
    reports = pd.DataFrame(generate_conflicting_reports()).dropna(subset="station_id")
    latest = reports.sort_values(["collected_at_ts", "event_id"]).drop_duplicates(
        [*STATION_DAY_KEY, "source_api"], keep="last"
    )
    latest = latest.assign(weight=1.0, weighted=latest.price)
    for _ in range(10):
        by_station_day = latest.groupby(STATION_DAY_KEY)
        consensus = by_station_day.weighted.transform(
            "sum"
        ) / by_station_day.weight.transform("sum")
        latest["error"] = ((latest.price - consensus) ** 2).where(
            by_station_day.price.transform("size") > 1
        )
        latest["weight"] = (
            1 / (0.0001 + latest.groupby(FEED, dropna=False).error.transform("mean"))
        ).fillna(1)
        latest["weighted"] = latest.weight * latest.price

    actual = {
        tuple(row[:4]): row[4:]
        for row in consensus_prices(spark, str(tmp_path)).collect()
    }
    for key, group in latest.groupby(STATION_DAY_KEY):
        expected = (
            len(group),
            group.price.max() - group.price.min(),
            group.weighted.sum() / group.weight.sum(),
            group.weight.sum(),
        )
        assert actual.pop(key) == pytest.approx(expected)
    assert not actual and latest.weight.nunique() > 5
