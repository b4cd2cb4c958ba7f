"""Generate a small, fully synthetic test dataset covering the edge cases the schemas allow.

The data is skewed: one station has a third of the observations and one placeholder ID a third of the raw rows.
Stations are clustered in one town, on both sides of the antimeridian, at a pole and along a long road.
"""

import json
import math
import random
from pathlib import Path

from fuelcast.operators.cleaning import DEFAULT_PRICE_RULES
from fuelcast.schemas import PRICE_RULES_SCHEMA, SERIES_DAY_KEYS
from tests.helpers import (
    Rows,
    add_parquet_file,
    day,
    run_reference_query,
    make_timestamp,
    make_observation,
)

NUM_DAYS = 36

_BRANDS = ["SOLAR", "SOLAR", "LUNAR", "ÁGUA", "O'NEIL \\ ${x}", "", None]
_FEEDS = ["PUMP", "CARD", "SIGN", "", None]
_TAX_INCREASE_DAYS = {"XA": 12, "XB": 19}
_BASE_PRICES = {"GASOLINE": 6.0, "DIESEL": 5.0, "ETHANOL": 4.2}


def write_edge_case_dataset(data_dir: Path) -> None:
    """Write all input tables to ``data_dir``, splitting the larger ones into three files each."""
    rng = random.Random(7)
    profiles = _generate_profiles(rng)
    observations = _generate_observations(rng, profiles)
    raw_reports = _generate_raw_reports(rng, observations, 900)
    replayed = [
        dict(row)
        for row in raw_reports
        if row["effective_date"] in (str(day(3)), str(day(30)))
    ]
    for row in replayed[::3]:
        row[rng.choice(["price", "tax_percent"])] = 5.5
    replayed = replayed[5:] + _generate_raw_reports(
        rng, [o for o in observations if o["effective_date"] == day(3)], 20
    )

    add_parquet_file(
        data_dir,
        "price_rules",
        [dict(zip(PRICE_RULES_SCHEMA.names, rule)) for rule in DEFAULT_PRICE_RULES],
    )
    add_parquet_file(data_dir, "station_profiles", profiles)
    add_parquet_file(data_dir, "replayed_reports", replayed)
    _write_in_three_files(rng, data_dir, "observations", observations)
    _write_in_three_files(rng, data_dir, "price_reports", raw_reports)
    _write_in_three_files(
        rng,
        data_dir,
        "landing_lines",
        _generate_landing_lines(rng, _generate_raw_reports(rng, observations, 600)),
    )
    gold = sorted(
        run_reference_query(data_dir, "daily_avg_price"),
        key=lambda row: repr([row[key] for key in SERIES_DAY_KEYS]),
    )
    _write_in_three_files(rng, data_dir, "forecast_log", _generate_forecasts(rng, gold))


def _write_in_three_files(
    rng: random.Random, data_dir: Path, table_name: str, rows: Rows
) -> None:
    shuffled = rng.sample(rows, len(rows))
    for file_index in range(3):
        add_parquet_file(data_dir, table_name, shuffled[file_index::3])


def _generate_profiles(rng: random.Random) -> Rows:
    town = [
        (-12.5 + rng.gauss(0, 0.012), -45.25 + rng.gauss(0, 0.012)) for _ in range(160)
    ]
    dense_cluster = [
        (-12.5 + rng.gauss(0, 0.0003), -45.25 + rng.gauss(0, 0.0003))
        for _ in range(150)
    ]
    road = [(-20.0, -50.0 + 0.018 * step) for step in range(25)]
    edge_cases = [
        (10.0, 179.995),
        (10.0, -179.995),
        (10.01, 180.0),
        (90.0, 0.0),
        (89.995, 120.0),
        (0.0, 0.0),
    ]
    coordinates = edge_cases + road + town + dense_cluster + [(-12.51, -45.26)] * 70
    return [
        {
            "station_id": f"BR-{i}" if i else "",
            "fuel_type": fuel,
            "country_code": "US" if i % 29 == 28 else "BR",
            "region_code": ["XA", "XA", "XB", None][i % 4],
            "city": ["Porto Claro", "São João", "", None][i % 7 % 4],
            "brand": _BRANDS[i % len(_BRANDS)],
            "currency": "BRL",
            "latitude": latitude,
            "longitude": longitude,
            "base_price": round(_BASE_PRICES[fuel] + rng.uniform(-0.4, 0.4), 2),
            "tax_percent": rng.choice([20.0, None]),
        }
        for i, (latitude, longitude) in enumerate(coordinates)
        for fuel in (_BASE_PRICES if i < 9 else ["GASOLINE"])
    ]


def _generate_observations(rng: random.Random, profiles: Rows) -> Rows:
    profile_days = [
        (p, n)
        for p in profiles[:45]
        for n in range(NUM_DAYS)
        if n != 20 and rng.random() < 0.9
    ]
    profile_days += [
        (p, n)
        for p in profiles[45:-3]
        for n in (1, 2, NUM_DAYS - 1)
        if rng.random() < 0.6
    ]
    profile_days += [
        (profiles[18], rng.choice([4, 5, 6, 7, 12]))
        for _ in range(len(profile_days) // 2)
    ]
    edge_case_overrides = [
        {"station_id": None},
        {"station_id": "UNKNOWN"},
        {"station_id": None, "latitude": -12.5001, "longitude": -45.2502},
        {"station_id": None, "latitude": -12.502, "longitude": -45.25},
        {"brand": None},
        {"brand": "LUNAR\t"},
        {"region_code": "XB", "currency": "USD"},
        {"country_code": "US"},
        {"latitude": -118.0, "longitude": -1e300},
        {"latitude": 45.0, "longitude": -45.0},
        {"price": 9.0005},
        {"price": 3.0},
    ]
    rows = []
    for i, (profile, day_offset) in enumerate(profile_days):
        price_varies = profile["base_price"] * 100 % 3 > 1
        price = round(
            profile["base_price"]
            + price_varies * rng.choice([0, 0, 0.01, 0.05, 0.002 * day_offset]),
            3,
        )
        hours = rng.choice(
            [
                -3,
                0,
                8,
                8,
                8 + 1 / 6,
                8.25,
                24,
                28.5,
                56,
                rng.uniform(0, 24),
                rng.uniform(7, 9),
            ]
        )
        row = make_observation(
            f"e{i}" if i else "",
            day_offset,
            price,
            hours,
            source_api=rng.choice(_FEEDS),
        )
        row |= {name: value for name, value in profile.items() if name in row}
        row["ingested_at"] = make_timestamp(
            day_offset + 1, [4.5, 4.5, -30, 4.5 + 1e-9, 28.5, 4.5, 200][i % 7]
        )
        if profile["tax_percent"] and day_offset >= _TAX_INCREASE_DAYS.get(
            profile["region_code"], NUM_DAYS
        ):
            row["tax_percent"] = [22.0, 22.0, 22.0, math.nan, math.inf][i % 5]
        rows.append(
            row | (rng.choice(edge_case_overrides) if rng.random() < 0.06 else {})
        )
    return rows


def _generate_raw_reports(rng: random.Random, observations: Rows, count: int) -> Rows:
    # Synthetic dirty values, injected deliberately for the tests.
    dirty_values = {
        "event_id": [None, "", "  ", " e5 ", "E5"],
        "country_code": [None, " br", "ar"],
        "city": [" são  JOÃO d'el-rei ", "\u00a0vila", None],
        "fuel_type": [None, "diesel  ", "lpg"],
        "price": [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 3.0, 10.0, 10.001],
        "tax_percent": [None, math.nan],
        "latitude": [None, math.nan, 1e9],
        "longitude": [None, math.nan],
        "effective_date": [
            None,
            "",
            "2026-02-30",
            "01/04/2026",
            "2026",
            "today",
            f" {day(50)} ",
        ],
        "collected_at": [
            None,
            "10:00:00",
            "2026-04-01T25:00:00",
            "2026-06-01 10:00:00.5",
            "2026-06-01T07:00:00-03:00",
        ],
        "source_api": [None, " card "],
    }
    rows = []
    for i in range(count):
        row = dict(rng.choice(observations))
        del row["ingested_at"]
        collected_at = row.pop("collected_at_ts")
        row["effective_date"] = str(
            rng.choice([row["effective_date"]] * 5 + [day(30), day(40)])
        )
        row["collected_at"] = rng.choice(
            [collected_at, make_timestamp(-5), make_timestamp(45), make_timestamp(45)]
        ).isoformat()
        row["event_id"] = rng.choice([row["event_id"], f"n{i // 3}", "unknown"])
        for name in rng.sample(sorted(dirty_values), rng.choice([0, 0, 1, 2])):
            row[name] = rng.choice(dirty_values[name])
        rows += [row] * rng.choice([1, 1, 1, 2])
        if rng.random() < 0.1:
            rows.append(row | {"currency": " brl"})
    return rows


def _generate_landing_lines(rng: random.Random, reports: Rows) -> Rows:
    # Synthetic lines, deliberately corrupted for the tests.
    edge_case_overrides = [
        {"price": "5.9"},
        {"latitude": True},
        {"station_id": 1017},
        {"price": 6},
        {"Price": 1.0},
    ]
    edge_case_overrides += [
        {"extra": {"price": [1, {"a": ': "x"'}]}},
        {"city": 'a": "b\\'},
        {"tax_percent": [1]},
    ]
    lines = []
    for row in reports:
        record = {
            k: v for k, v in row.items() if not isinstance(v, float) or math.isfinite(v)
        }
        record |= rng.choice(edge_case_overrides) if rng.random() < 0.2 else {}
        text = json.dumps(record, ensure_ascii=rng.random() < 0.5)
        malformed_lines = [
            "",
            " \t",
            "timed out",
            text[: rng.randrange(1, len(text))],
            "{'event_id': 'x'}",
        ]
        lines.append(rng.choice(malformed_lines) if rng.random() < 0.15 else text)
    return [
        {
            "line_id": line_id,
            "folder_date": day(line_id % 9),
            "file_name": f"{line_id % 2}.json",
            "raw_line": text,
        }
        for line_id, text in enumerate(lines)
    ]


def _generate_forecasts(rng: random.Random, gold: Rows) -> Rows:
    row_model_pairs = [
        (row, model) for row in gold for model in "aabc" if rng.random() < 0.4
    ]
    rows = []
    for forecast_id, (row, model) in enumerate(row_model_pairs):
        day_offset = (row["effective_date"] - day(0)).days + (rng.random() < 0.05)
        forecast = {key: row[key] for key in SERIES_DAY_KEYS} | {
            "forecast_id": forecast_id,
            "effective_date": day(day_offset),
            "prediction_for_date": day(day_offset + 1),
            "predicted_price_next_day": round(
                row["avg_price"] + rng.choice([0, 0, 0.1, -0.2]), 4
            ),
            "model_uri": f"models/{model}",
        }
        if day_offset != 9:
            rows.append(forecast)
    return rows
