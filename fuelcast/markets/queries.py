"""Entry points that run the market analytics on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fuelcast.markets import (
    cells,
    competition,
    pumps,
    reactions,
    regions,
    segments,
    series,
    sketches,
)
from fuelcast.operators.cleaning import curate
from fuelcast.operators.features import aggregate_daily_means, build_gold_features
from fuelcast.sources.datasets import load, load_all
from fuelcast.sources.tables import overwrite_and_reload
from fuelcast.workspace import make_unique_path


def calendar_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build trend features over calendar-day windows, including the date gaps around each row."""
    return series.build_calendar_features(
        aggregate_daily_means(load(spark, data_dir, "observations"))
    )


def gap_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing dates in each series with forward-filled and interpolated prices."""
    return series.fill_gaps(
        aggregate_daily_means(load(spark, data_dir, "observations"))
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each incoming event to the gold features available before its date."""
    reports, rules, observations = load_all(
        spark, data_dir, "price_reports", "price_rules", "observations"
    )
    return series.join_features_as_of(
        curate(reports, rules), build_gold_features(observations)
    )


def smoothed_price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' exponentially smoothed price and volatility of returns."""
    return series.with_ewma_features(
        aggregate_daily_means(load(spark, data_dir, "observations"))
    )


def series_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each series and summarize the residuals."""
    return series.fit_linear_trends(
        aggregate_daily_means(load(spark, data_dir, "observations"))
    )


def most_volatile_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most volatile series per month, country and fuel."""
    return series.find_most_volatile(
        build_gold_features(load(spark, data_dir, "observations"))
    )


def price_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect breakouts from each series' recent range and measure how much of the market moved with them."""
    return series.detect_price_shocks(
        build_gold_features(load(spark, data_dir, "observations"))
    )


def weekday_price_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-of-week price pattern per country and fuel."""
    return series.compute_weekday_pattern(
        aggregate_daily_means(load(spark, data_dir, "observations"))
    )


def series_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the series into four segments by price level, volatility and price stickiness."""
    return segments.with_segment(
        segments.build_segment_features(
            build_gold_features(load(spark, data_dir, "observations"))
        )
    )


def station_weighted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily series prices with equal weight per station."""
    return pumps.compute_station_weighted_prices(load(spark, data_dir, "observations"))


def time_weighted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pump's daily time-weighted average price."""
    return pumps.compute_time_weighted_prices(load(spark, data_dir, "observations"))


def weekly_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pump's weekly open, high, low and close, and count its price increases and decreases."""
    return pumps.compute_weekly_ohlc(load(spark, data_dir, "observations"))


def seasonal_expected_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected and reported prices for every registered pump and day."""
    return pumps.compare_expected_prices(
        *load_all(spark, data_dir, "station_profiles", "observations")
    )


def geohash_price_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly prices per geohash cell at four resolutions."""
    return cells.build_price_pyramid(load(spark, data_dir, "observations"))


def neighbour_cell_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cell's daily price with those of its adjacent cells."""
    return cells.compare_neighbour_prices(load(spark, data_dir, "observations"))


def cheapest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three cheapest stations with a recent price per geohash cell and fuel."""
    return cells.find_cheapest_stations(load(spark, data_dir, "observations"))


def brand_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's price premium over its competitors in the same cell."""
    return cells.compute_brand_premiums(load(spark, data_dir, "observations"))


def nearby_competitor_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pump's daily price with all competitors within three kilometres."""
    return competition.compare_competitor_prices(
        *load_all(spark, data_dir, "station_profiles", "observations")
    )


def local_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into connected components, linking those at most two kilometres apart."""
    return competition.find_local_markets(load(spark, data_dir, "station_profiles"))


def regional_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly prices per fuel by city, region and country."""
    return regions.rollup_prices_by_area(load(spark, data_dir, "observations"))


def ethanol_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ethanol-to-gasoline price ratio with its break-even point per region and week."""
    return regions.compute_ethanol_ratio(load(spark, data_dir, "observations"))


def chained_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily price index per country and fuel that controls for which stations reported."""
    return regions.compute_chained_index(load(spark, data_dir, "observations"))


def station_day_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's persistent premium, controlling for daily market price changes."""
    return regions.fit_station_premiums(load(spark, data_dir, "observations"))


def approx_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily station sketches, and estimate daily, weekly and monthly active stations from them."""
    daily_sketches = sketches.build_daily_station_sketches(
        load(spark, data_dir, "observations")
    )
    return sketches.estimate_active_stations(
        overwrite_and_reload(
            daily_sketches, make_unique_path(spark, "station-sketches")
        )
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles per country and fuel, by week and overall."""
    return sketches.estimate_price_percentiles(load(spark, data_dir, "observations"))


def tax_change_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price effect of each regional fuel tax change, using regions without a change as controls."""
    return reactions.estimate_tax_effects(load(spark, data_dir, "observations"))


def brand_price_leadership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead-lag correlations between the daily price changes of each brand and its local competitors."""
    return reactions.compute_price_leadership(load(spark, data_dir, "observations"))
