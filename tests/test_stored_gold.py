"""Query plan tests for the stored gold table. Training scans it many times, so each scan must be cheap."""

import re

from fuelcast.forecasting.encoding import Encoding
from fuelcast.forecasting.inputs import (
    build_gold_from_dir,
    train_and_register_from_dir,
    build_split_from_dir,
)
from fuelcast.forecasting.model import ForecasterSettings
from fuelcast.sources.tables import overwrite_and_reload
from tests.helpers import (
    add_parquet_file,
    assert_same_rows,
    make_observation,
    get_physical_plan,
    collect_rows,
)


def test_gold_scan_prunes_unused_columns(spark, tmp_path):
    add_parquet_file(
        tmp_path,
        "observations",
        [
            make_observation(str(offset), offset, 5 + offset / 100)
            for offset in range(20)
        ],
    )
    run = train_and_register_from_dir(
        spark, str(tmp_path), ForecasterSettings(trees=1, max_depth=1)
    )
    for split in (run.split, build_split_from_dir(spark, str(tmp_path))):
        assert re.search(
            r"FileScan parquet \[avg_price#\d+\]",
            get_physical_plan(split.gold.select("avg_price")),
        )
        assert_same_rows(
            collect_rows(split.gold),
            collect_rows(build_gold_from_dir(spark, str(tmp_path))),
        )


def test_slot_lookup_is_per_feature_without_concatenated_keys(spark, tmp_path):
    overlapping_categories = {"country_code": "x", "fuel_type": "x"}
    add_parquet_file(
        tmp_path,
        "observations",
        [
            make_observation(brand, brand=brand, **overlapping_categories)
            for brand in "xy"
        ],
    )
    gold_df = overwrite_and_reload(
        build_gold_from_dir(spark, str(tmp_path)), str(tmp_path / "gold")
    )
    slots_df = (
        Encoding.learn(gold_df)
        .slots(gold_df)
        .select("country_slot", "fuel_slot", "brand_slot")
    )
    assert "concat(" not in get_physical_plan(slots_df)
    assert sorted(slots_df.collect()) == [(0, 1, 2), (0, 1, 3)]
