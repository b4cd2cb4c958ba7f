"""Point-in-time reconstruction of the features available to each morning's scoring run.

The gold table is rebuilt from all ingested data, including late-arriving reports that those runs did not see.
Training on it overstates model performance; the difference is the training-serving skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.functions.columns import to_aliased_columns
from fuelcast.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    micros_since_midnight,
)
from fuelcast.operators.features import (
    MAX_WINDOW_ROWS,
    ordered_series_window,
    series_window,
    with_geohash,
    with_window_features,
    with_weekday,
)
from fuelcast.schemas import LABEL, SERIES_DAY_KEYS


def reconstruct_served_features(
    observations: DataFrame, run_hour: float = 4.5
) -> DataFrame:
    """Reconstruct each gold row's price features as of the next day's run at ``run_hour`` UTC.

    ``was_served`` is false if none of the day's reports had been ingested by then. ``max_skew`` is the largest
    absolute difference between a price feature's final and served values. The label and weekday use final values.

    Rather than replaying each run, this pre-aggregates each day by load and limits the window frame to the
    preceding 30 served days, since older data cannot affect the features.
    """
    preceding_window = ordered_series_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    lookback_window = (
        series_window().orderBy("served_before").rangeBetween(1 - MAX_WINDOW_ROWS, 0)
    )
    is_loaded_sql = "load.first_run <= effective_date"
    as_of_price_sql = f"""try_divide(
        aggregate(day.loads, 0D, (total, load) -> total + if({is_loaded_sql}, load.price_sum, 0)),
        aggregate(day.loads, 0L, (total, load) -> total + if({is_loaded_sql}, load.reports, 0)))"""
    price_history_sql = (
        f"array_compact(transform(sort_array(days, false), day -> {as_of_price_sql}))"
    )
    served_features = {
        "avg_price": "get(prices, 0)",
        "moving_avg_7d": "week_mean",
        "moving_avg_30d": _array_mean_sql("prices"),
        "volatility_7d": f"sqrt({_array_mean_sql('transform(slice(prices, 1, 7), price -> pow(price - week_mean, 2))')})",
        "lag_1d_price": "get(prices, 1)",
    }
    skews_sql = ", ".join(
        f"abs({expression} - {name})" for name, expression in served_features.items()
    )
    return (
        with_weekday(
            with_window_features(_aggregate_daily_loads(observations, run_hour))
        )
        .withColumn("served_before", F.count_if("was_served").over(preceding_window))
        .withColumn(
            "days",
            F.collect_list(F.struct("effective_date", "loads")).over(lookback_window),
        )
        .withColumn(
            "prices",
            F.expr(
                f"if(was_served, slice({price_history_sql}, 1, {MAX_WINDOW_ROWS}), NULL)"
            ),
        )
        .withColumn("week_mean", F.expr(_array_mean_sql("slice(prices, 1, 7)")))
        .select(
            *SERIES_DAY_KEYS,
            "was_served",
            *to_aliased_columns(**served_features),
            "stations_count",
            "day_of_week",
            "is_weekend",
            LABEL,
            *to_aliased_columns(max_skew=f"greatest({skews_sql})"),
        )
    )


def _aggregate_daily_loads(observations: DataFrame, run_hour: float) -> DataFrame:
    """Compute the final mean price per series and day, with subtotals by the first run to see each report."""
    cutoff_micros = MICROS_PER_DAY + round(run_hour * MICROS_PER_HOUR)
    lateness_micros = F.greatest(
        micros_since_midnight("effective_date", "ingested_at") - cutoff_micros, F.lit(0)
    )
    first_run = F.date_add(
        "effective_date", F.ceil(lateness_micros / MICROS_PER_DAY).cast("int")
    )
    return (
        with_geohash(observations)
        .groupBy(*SERIES_DAY_KEYS, first_run.alias("first_run"))
        .agg(
            *to_aliased_columns(
                reports="count(*)",
                price_sum="sum(price)",
                stations="count(DISTINCT station_id)",
            )
        )
        .groupBy(*SERIES_DAY_KEYS)
        .agg(
            *to_aliased_columns(
                avg_price="sum(price_sum) / sum(reports)",
                loads="sort_array(collect_list(struct(first_run, reports, price_sum)))",
                was_served="any(first_run = effective_date)",
                stations_count="max(stations) FILTER (WHERE first_run = effective_date)",
            )
        )
    )


def _array_mean_sql(array_sql: str) -> str:
    return f"aggregate({array_sql}, 0D, (total, value) -> total + value) / array_size({array_sql})"
