"""Test column expressions against Python reference implementations and known values."""

import json
import math
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from fuelcast.functions.geo import GEOHASH_DIGITS, Grid, great_circle_m
from fuelcast.functions.jsontext import field_kinds, is_json_object
from fuelcast.functions.literals import sql_literal
from fuelcast.functions.metrics import r2
from fuelcast.functions.times import iso_date, iso_instant, utc_date
from fuelcast.operators.features import with_geohash
from tests.helpers import create_df, report, collect_rows


def evaluate_expression(spark, expression, values, data_type="string"):
    df = create_df(spark, [{"value": value} for value in values], f"value {data_type}")
    return [
        row["result"]
        for row in collect_rows(df.select(expression("value").alias("result")))
    ]


def reference_geohash(latitude, longitude, length):
    ranges, point, bits = [[-180.0, 180.0], [-90.0, 90.0]], (longitude, latitude), ""
    for bit_index in range(5 * length):
        midpoint = sum(ranges[bit_index % 2]) / 2
        in_upper_half = point[bit_index % 2] > midpoint
        ranges[bit_index % 2][not in_upper_half] = midpoint
        bits += "01"[in_upper_half]
    return "".join(
        GEOHASH_DIGITS[int(bits[start : start + 5], 2)]
        for start in range(0, len(bits), 5)
    )


def compute_geohashes(spark, points, length=5):
    df = create_df(
        spark,
        [{"latitude": y, "longitude": x} for y, x in points],
        "latitude double, longitude double",
    )
    return [row["geohash"] for row in collect_rows(with_geohash(df, Grid(length)))]


def test_known_geohashes(spark):
    expected = {
        (57.64911, 10.40744): "u4pru",
        (42.6, -5.6): "ezs42",
        (0.0, 0.0): "7zzzz",
        (90.0, 180.0): "zzzzz",
        (-90.0, -180.0): "00000",
        (1e300, math.inf): "zzzzz",
        (None, 1.0): None,
        (1.0, math.nan): None,
    }
    assert compute_geohashes(spark, expected) == list(expected.values())


@pytest.mark.parametrize("length", [1, 4, 5, 6, 12])
def test_geohash_matches_bisection_on_and_near_cell_boundaries(spark, length):
    rng, grid = random.Random(length), Grid(length)
    points = [(rng.uniform(-95, 95), rng.uniform(-190, 190)) for _ in range(300)]
    for _ in range(100):
        y = rng.randrange(1, grid.y.cells, 2) * grid.y.step - 90
        x = rng.randrange(1, grid.x.cells, 2) * grid.x.step - 180
        points += [
            (y, x),
            *(
                (math.nextafter(y, direction), math.nextafter(x, direction))
                for direction in (-999, 999)
            ),
        ]
    assert compute_geohashes(spark, points, length) == [
        reference_geohash(y, x, length) for y, x in points
    ]


def test_great_circle_distances(spark):
    meters_per_degree = 6_371_000 * math.pi / 180
    pairs = [
        ("0D", "179.5D", "0D", "-179.5D"),
        ("12.5D", "10D", "-12.5D", "-170D"),
        ("0D", "0D", "NULL", "0D"),
    ]
    distances = (
        spark.range(1).select(*(great_circle_m(*pair) for pair in pairs)).first()
    )
    assert list(distances) == [
        pytest.approx(meters_per_degree),
        pytest.approx(180 * meters_per_degree),
        None,
    ]


def test_iso_date_parsing(spark):
    valid = [" 2026-04-01  ", "2026-4-1", "2026-04-01T23:00:00-03:00"]
    invalid = [
        None,
        "",
        "n/a",
        "today",
        "2026",
        "2026-02-30",
        "01/04/2026",
        "0000-01-01",
        "2026-04-01 soon",
    ]
    assert evaluate_expression(spark, iso_date, valid + invalid) == [
        date(2026, 4, 1)
    ] * 3 + [None] * len(invalid)


def test_iso_instant_defaults_to_utc(spark):
    expected = {
        "2026-04-01T10:00:00": datetime(2026, 4, 1, 10, tzinfo=UTC),
        " 2026-04-01 10:00:00.25 ": datetime(2026, 4, 1, 10, 0, 0, 250000, UTC),
        "2026-04-01T10:00:00.123456789Z": datetime(2026, 4, 1, 10, 0, 0, 123456, UTC),
        "2026-04-01T10:00:00-03:00": datetime(2026, 4, 1, 13, tzinfo=UTC),
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30, tzinfo=UTC),
        "2026-04-01T10:15": datetime(2026, 4, 1, 10, 15, tzinfo=UTC),
        "2026-04-01": datetime(2026, 4, 1, tzinfo=UTC),
        **dict.fromkeys(
            [None, "", "now", "10:00:00", "2026-04-01T24:00:00", "2026-02-30T10:00:00"]
        ),
    }
    assert evaluate_expression(spark, iso_instant, expected) == list(expected.values())


def test_utc_date_at_day_boundaries_before_and_after_epoch(spark):
    timestamps = [
        datetime(year, 5, 5, *time, UTC)
        for year in (1969, 2026)
        for time in ((0,) * 4, (23, 59, 59, 999999))
    ]
    assert evaluate_expression(spark, utc_date, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(2, 2), (2, 2)], 1.0),
        ([(2, 2), (3, 2)], 0.0),
        ([(3, 1), (1, 3)], -3.0),
        ([(1, None)], None),
    ],
)
def test_r2_handles_constant_and_missing_actuals(spark, pairs, expected):
    df = create_df(
        spark,
        [{"guess": predicted, "actual": actual} for predicted, actual in pairs],
        "guess double, actual double",
    )
    assert df.agg(r2("guess", "actual")).first()[0] == expected


def test_sql_literal_round_trips_special_characters_and_scalars(spark):
    values = [
        "it's",
        "back\\slash",
        "${spark.app.name}",
        "{x} :y ?",
        "ação\t\n",
        "",
        0.1,
        math.inf,
        -3,
        True,
        None,
    ]
    assert (
        list(
            spark.range(1)
            .select(*(F.expr(sql_literal(value)) for value in values))
            .first()
        )
        == values
    )


def test_json_validation_matches_strict_parser(spark):
    # Synthetic JSON lines, deliberately corrupted for this test.
    line = json.dumps(report(city='a "b": \\ ç', extra={"list": [1, {"deep": None}]}))
    lines = [line[:i] for i in range(len(line) + 1)]
    lines += [line[:i] + line[i + 1 :] for i in range(len(line))]
    lines += [
        line + suffix
        for suffix in (" ", " x", line, f",{line}", "]", ",", ',{"end":"0"}]')
    ]
    lines += [
        f"[{line}]",
        "{}",
        "null",
        "5",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1, "a": 2}',
        '{"a": "x\ty"}',
    ]

    def is_object(text):
        try:
            return isinstance(json.loads(text, parse_constant=int), dict)
        except ValueError:
            return False

    assert evaluate_expression(spark, is_json_object, lines) == [
        is_object(text) for text in lines
    ]
    assert [
        field_types is not None
        for field_types in evaluate_expression(spark, field_kinds, lines)
    ] == [is_object(text) for text in lines]


def test_field_kinds_distinguishes_numbers_from_numeric_strings(spark):
    line = r'{"a": 5, "b" : "5", "c": null, "d": [":"], "e": {"x": "y"}, "f": true, "g\":": "\\", "h": 1e999}'
    expected_types = [
        "number",
        "string",
        "null",
        "other",
        "other",
        "other",
        "string",
        "number",
    ]
    # A duplicate key in a nested object triggers the slow path; also exercise it with a very long string.
    duplicate_key_line = line.replace(
        '"x": "y"', '"x": 1, "x": ' + json.dumps('ç"' * 20_000)
    )
    assert (
        evaluate_expression(spark, field_kinds, [line, duplicate_key_line])
        == [list(zip(json.loads(line), expected_types))] * 2
    )
