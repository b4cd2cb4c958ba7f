"""Time series analysis of prices. Inputs have the same grain as gold: one row per series and day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.functions.columns import to_aliased_columns
from fuelcast.functions.metrics import PRICE_TOLERANCE
from fuelcast.functions.times import month_start, week_start, weekend_flag
from fuelcast.operators.features import (
    ordered_series_window,
    series_window,
    with_geohash,
)
from fuelcast.operators.joins import lookup_join
from fuelcast.operators.smoothing import with_ewma
from fuelcast.schemas import MARKET_KEYS, SERIES_KEYS, SERIES_DAY_KEYS
from fuelcast.workspace import materialize

SERVED_FEATURES = ("avg_price", "moving_avg_7d", "moving_avg_30d", "volatility_7d")


def build_calendar_features(daily_df: DataFrame) -> DataFrame:
    """Compute gold's trend features over calendar days instead of rows, along with the gaps between observations."""
    window = series_window().orderBy("day_number")
    window_7d = window.rangeBetween(-6, 0)
    window_30d = window.rangeBetween(-29, 0)
    days_since_previous = F.col("day_number") - F.lag("day_number").over(window)
    days_until_next = F.lead("day_number").over(window) - F.col("day_number")
    return daily_df.withColumn("day_number", F.unix_date("effective_date")).select(
        *SERIES_DAY_KEYS,
        "avg_price",
        *to_aliased_columns(
            calendar_avg_7d=F.avg("avg_price").over(window_7d),
            calendar_avg_30d=F.avg("avg_price").over(window_30d),
            days_in_7d=F.count("*").over(window_7d).cast("int"),
            days_in_30d=F.count("*").over(window_30d).cast("int"),
            calendar_volatility_7d=F.stddev_pop("avg_price").over(window_7d),
            yesterday_price=F.when(
                days_since_previous == 1, F.lag("avg_price").over(window)
            ),
            tomorrow_price=F.when(
                days_until_next == 1, F.lead("avg_price").over(window)
            ),
            days_since_previous=days_since_previous,
            days_until_next=days_until_next,
        ),
    )


def fill_gaps(daily_df: DataFrame) -> DataFrame:
    """Fill missing dates between each series' first and last day with forward-filled and interpolated prices."""
    window = ordered_series_window()
    days_until_next = F.datediff(
        F.lead("effective_date").over(window), "effective_date"
    )
    daily_step = (
        F.lead("avg_price").over(window) - F.col("avg_price")
    ) / days_until_next
    return (
        daily_df.withColumns({"until_next": days_until_next, "daily_step": daily_step})
        .withColumn("age", F.expr("explode(sequence(0, coalesce(until_next, 1) - 1))"))
        .selectExpr(
            "date_add(effective_date, age) AS effective_date",
            *SERIES_KEYS,
            "if(age = 0, avg_price, NULL) AS observed_price",
            "avg_price AS carried_price",
            "age AS days_since_observed",
            "avg_price + age * coalesce(daily_step, 0) AS interpolated_price",
        )
    )


def join_features_as_of(events_df: DataFrame, gold_df: DataFrame) -> DataFrame:
    """Join each event to its series' latest gold features strictly before the event date, with no age limit.

    The as-of join runs once per series and day, not per event, and the result is joined back to the events.
    """
    events_df = materialize(
        with_geohash(events_df).select("event_id", *SERIES_DAY_KEYS, "price")
    )
    event_keys_df = events_df.select(*SERIES_DAY_KEYS).distinct()
    features_df = gold_df.select(
        *SERIES_DAY_KEYS, F.struct("effective_date", *SERVED_FEATURES).alias("offer")
    )
    # Sort event keys before feature rows on the same date to prevent same-day feature leakage.
    as_of_window = series_window().orderBy("effective_date", F.col("offer").isNotNull())
    matched_df = (
        event_keys_df.unionByName(features_df, allowMissingColumns=True)
        .withColumn("known", F.last("offer", ignorenulls=True).over(as_of_window))
        .filter("offer IS NULL AND known IS NOT NULL")
        .selectExpr(
            *SERIES_DAY_KEYS,
            "known.effective_date AS feature_date",
            "datediff(effective_date, known.effective_date) AS feature_age_days",
            *(f"known.{name}" for name in SERVED_FEATURES),
        )
    )
    return lookup_join(events_df, materialize(matched_df), SERIES_DAY_KEYS)


def with_ewma_features(
    daily_df: DataFrame, price_alpha: float = 0.25, variance_alpha: float = 0.06
) -> DataFrame:
    """Compute the EWMA price and the EWMA volatility of log returns, which is comparable across price levels."""
    log_return = F.log(
        F.col("avg_price") / F.lag("avg_price").over(ordered_series_window())
    )
    df = daily_df.select(*SERIES_DAY_KEYS, "avg_price", log_return.alias("log_return"))
    keys = SERIES_KEYS[::-1]
    df = with_ewma(
        df, keys, "effective_date", "avg_price", price_alpha, "smoothed_price"
    )
    df = with_ewma(
        df,
        keys,
        "effective_date",
        "log_return * log_return",
        variance_alpha,
        "variance",
    )
    return df.withColumn("smoothed_volatility", F.sqrt("variance")).drop("variance")


def fit_linear_trends(daily_df: DataFrame, min_days: int = 3) -> DataFrame:
    """Fit a least-squares trend over calendar days for each series and compute its residual standard deviation."""
    moments_df = (
        daily_df.withColumn("day", F.unix_date("effective_date"))
        .groupBy(*SERIES_KEYS)
        .agg(
            *to_aliased_columns(
                observed_days="count(*)",
                first_date="min(effective_date)",
                last_date="max(effective_date)",
                mean_day="avg(day)",
                mean_price="avg(avg_price)",
                day_variance="var_pop(day)",
                price_variance="var_pop(avg_price)",
                covariance="covar_pop(day, avg_price)",
            )
        )
        .selectExpr(
            "*",
            f"if(observed_days >= {max(min_days, 2)}, covariance / day_variance, NULL) AS slope",
        )
    )
    return moments_df.select(
        *SERIES_KEYS,
        "observed_days",
        "first_date",
        "last_date",
        *to_aliased_columns(
            slope_per_day="slope",
            start_price="mean_price + slope * (unix_date(first_date) - mean_day)",
            residual_stddev="sqrt(abs(price_variance - slope * covariance))",
            next_day_price="mean_price + slope * (unix_date(last_date) + 1 - mean_day)",
        ),
    )


def find_most_volatile(
    gold_df: DataFrame, top_n: int = 10, min_changes: int = 10
) -> DataFrame:
    """Return the ``top_n`` series per market and month by the standard deviation of their relative price changes."""
    sort_order = [
        F.round("change_stddev", 7).desc(),
        F.asc_nulls_last("brand"),
        F.asc_nulls_last("geohash"),
    ]
    rank = F.row_number().over(
        Window.partitionBy("month_start", *MARKET_KEYS).orderBy(*sort_order)
    )
    metrics = {
        "change_count": "count(*)",
        "change_stddev": "stddev_pop(change)",
        "largest_move": "max(abs(change))",
    }
    return (
        gold_df.filter("lag_1d_price IS NOT NULL")
        .withColumn("change", F.expr("avg_price / lag_1d_price - 1"))
        .groupBy(month_start("effective_date").alias("month_start"), *SERIES_KEYS)
        .agg(*to_aliased_columns(**metrics))
        .filter(F.col("change_count") >= min_changes)
        .select(
            "month_start",
            *MARKET_KEYS,
            rank.alias("volatility_rank"),
            "brand",
            "geohash",
            *metrics,
        )
        .filter(F.col("volatility_rank") <= top_n)
    )


def detect_price_shocks(
    gold_df: DataFrame, num_stddevs: float = 3.0, min_move: float = 0.02
) -> DataFrame:
    """Find outlier prices relative to each series' previous seven observations, and the share of the market affected."""
    window = ordered_series_window()
    threshold = f"greatest({num_stddevs!r}D * prior_volatility, {min_move!r}D * expected_price) + {PRICE_TOLERANCE}"
    direction = f"if(abs(avg_price - expected_price) > {threshold}, if(avg_price > expected_price, 'up', 'down'), NULL)"
    flagged_df = materialize(
        gold_df.select(
            *SERIES_DAY_KEYS,
            "avg_price",
            *to_aliased_columns(
                expected_price=F.lag("moving_avg_7d").over(window),
                prior_volatility=F.lag("volatility_7d").over(window),
                place=F.row_number().over(window),
            ),
        )
        .filter("place > 7")
        .drop("place")
        .withColumn("direction", F.expr(direction))
    )
    market_day_keys = ["effective_date", *MARKET_KEYS]
    shares_df = flagged_df.groupBy(*market_day_keys).agg(
        *to_aliased_columns(
            up="count_if(direction = 'up') / count(*)",
            down="count_if(direction = 'down') / count(*)",
        )
    )
    shocks_df = lookup_join(
        flagged_df.filter("direction IS NOT NULL"),
        materialize(shares_df),
        market_day_keys,
    )
    return shocks_df.selectExpr(
        *flagged_df.columns, "if(direction = 'up', up, down) AS shock_share"
    )


def compute_weekday_pattern(daily_df: DataFrame) -> DataFrame:
    """Compute day-of-week seasonality relative to each series' weekly mean, using complete weeks only."""
    week_window = series_window("week_start")
    return (
        daily_df.withColumn("week_start", week_start("effective_date"))
        .select(
            *MARKET_KEYS,
            *to_aliased_columns(
                day_of_week="dayofweek(effective_date)",
                days_in_week=F.count("*").over(week_window),
                ratio=F.col("avg_price") / F.avg("avg_price").over(week_window),
                above_lowest=F.col("avg_price") - F.min("avg_price").over(week_window),
            ),
        )
        .filter("days_in_week = 7")
        .groupBy(
            *MARKET_KEYS, "day_of_week", weekend_flag("day_of_week").alias("is_weekend")
        )
        .agg(
            *to_aliased_columns(
                series_weeks="count(*)",
                mean_ratio="avg(ratio)",
                cheapest_share=f"count_if(above_lowest <= {PRICE_TOLERANCE}) / count(*)",
            )
        )
    )
