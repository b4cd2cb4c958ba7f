"""Model monitoring: forecast accuracy against actuals, forecast coverage and feature drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.forecasting.split import TimeSplit, select_training_rows
from fuelcast.functions.columns import to_aliased_columns
from fuelcast.functions.literals import sql_literal
from fuelcast.functions.metrics import PRICE_TOLERANCE, mae, r2, rmse
from fuelcast.functions.times import week_start
from fuelcast.operators.calendar import DateSpan
from fuelcast.operators.features import (
    ordered_series_window,
    aggregate_daily_means,
    with_geohash,
)
from fuelcast.operators.joins import null_safe_join
from fuelcast.schemas import (
    CATEGORICAL_FEATURES,
    FEATURES,
    LABEL,
    MARKET_KEYS,
    NUMERIC_FEATURES,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
)

NAIVE_PREDICTORS = ("avg_price", "moving_avg_7d", "moving_avg_30d")

_FORECAST_KEY = (*SERIES_KEYS, "prediction_for_date")
# Two errors closer than this are a tie.
_WINNING_MARGIN = 1e-9


def compute_baseline_errors(
    validation_df: DataFrame, predictors: Sequence[str] = NAIVE_PREDICTORS
) -> DataFrame:
    """Evaluate each predictor column as a naive forecast, per market and overall (null market keys)."""
    baselines_df = validation_df.unpivot(
        [*MARKET_KEYS, LABEL], list(predictors), "predictor", "guess"
    )
    return baselines_df.groupingSets(
        [["predictor", *MARKET_KEYS], ["predictor"]], "predictor", *MARKET_KEYS
    ).agg(
        *to_aliased_columns(
            row_count="count(*)",
            mae=mae("guess", LABEL),
            rmse=rmse("guess", LABEL),
            r2=r2("guess", LABEL),
        )
    )


def get_latest_forecasts(forecast_log_df: DataFrame) -> DataFrame:
    """Return the latest forecast for each model, series and target date, as ``predicted``."""
    latest_prediction_sql = "max_by(predicted_price_next_day, forecast_id)"
    return forecast_log_df.groupBy("model_uri", *_FORECAST_KEY).agg(
        *to_aliased_columns(predicted=latest_prediction_sql)
    )


def join_forecasts_with_actuals(
    forecast_log_df: DataFrame, observations_df: DataFrame
) -> DataFrame:
    """Left join the latest forecasts to the target date's ``actual`` mean price and ``price_before``.

    ``price_before`` is the mean price on the series' previous reported day.
    """
    actuals_df = aggregate_daily_means(observations_df).select(
        *SERIES_KEYS,
        *to_aliased_columns(
            prediction_for_date="effective_date",
            actual="avg_price",
            price_before=F.lag("avg_price").over(ordered_series_window()),
        ),
    )
    return null_safe_join(
        get_latest_forecasts(forecast_log_df), actuals_df, _FORECAST_KEY, "left"
    )


def compute_weekly_accuracy(
    forecast_log_df: DataFrame, observations_df: DataFrame
) -> DataFrame:
    """Compute error metrics per model, market and week, over the forecasts that have an actual."""
    return (
        join_forecasts_with_actuals(forecast_log_df, observations_df)
        .groupBy(
            "model_uri",
            *MARKET_KEYS,
            week_start("prediction_for_date").alias("week_start"),
        )
        .agg(
            *to_aliased_columns(
                forecasts="count(*)",
                matched_forecasts="count(actual)",
                bias="avg(predicted - actual)",
                mae=mae("predicted", "actual"),
                rmse=rmse("predicted", "actual"),
                r2=r2("predicted", "actual"),
            )
        )
    )


def compute_skill_scores(
    forecast_log_df: DataFrame, observations_df: DataFrame
) -> DataFrame:
    """Compare each model with the no-change baseline on the same rows, per market.

    ``skill`` is the relative reduction in RMSE from the baseline; below 0 the baseline is better.
    ``direction_share`` is the directional accuracy on the rows where the price changed.
    """
    price_changed = f"abs(actual - price_before) > {PRICE_TOLERANCE}"
    direction_correct = f"(predicted - price_before) * signum(actual - price_before) > {PRICE_TOLERANCE}"
    return (
        join_forecasts_with_actuals(forecast_log_df, observations_df)
        .filter("price_before IS NOT NULL")
        .groupBy("model_uri", *MARKET_KEYS)
        .agg(
            *to_aliased_columns(
                cases="count(*)",
                moves=f"count_if({price_changed})",
                direction_share=f"avg(double({direction_correct})) FILTER (WHERE {price_changed})",
                rmse=rmse("predicted", "actual"),
                no_change_rmse=rmse("price_before", "actual"),
            )
        )
        .selectExpr(
            "*",
            f"if(no_change_rmse < {PRICE_TOLERANCE}, NULL, 1 - rmse / no_change_rmse) AS skill",
        )
    )


def find_biased_series(
    forecast_log_df: DataFrame,
    observations_df: DataFrame,
    min_cases: int = 10,
    standard_errors: float = 3.0,
) -> DataFrame:
    """Find series that a model systematically over- or underestimates, which market-level bias can hide.

    A series is returned if its mean error is more than ``standard_errors`` standard errors from zero.
    """
    return (
        join_forecasts_with_actuals(forecast_log_df, observations_df)
        .filter("actual IS NOT NULL")
        .groupBy("model_uri", *SERIES_KEYS)
        .agg(
            *to_aliased_columns(
                cases="count(*)",
                bias="avg(predicted - actual)",
                standard_error="stddev_samp(predicted - actual) / sqrt(count(*))",
            )
        )
        .filter(F.col("cases") >= min_cases)
        .filter(
            F.abs("bias") > standard_errors * F.col("standard_error") + PRICE_TOLERANCE
        )
    )


def compare_models_pairwise(
    forecast_log_df: DataFrame, observations_df: DataFrame
) -> DataFrame:
    """Compare each pair of models per market, using only the series and dates that both forecast.

    Forecasts are deduplicated first, so the self-join matches each row with at most one row per model.
    """
    matched_df = join_forecasts_with_actuals(forecast_log_df, observations_df).filter(
        "actual IS NOT NULL"
    )
    model_a_df, model_b_df = (
        matched_df.selectExpr(
            *_FORECAST_KEY,
            f"model_uri AS model_{side}",
            f"abs(predicted - actual) AS miss_{side}",
        )
        for side in "ab"
    )
    return (
        null_safe_join(model_a_df, model_b_df, _FORECAST_KEY)
        .filter("model_a < model_b")
        .groupBy(*MARKET_KEYS, "model_a", "model_b")
        .agg(
            *to_aliased_columns(
                shared_cases="count(*)",
                rmse_a=rmse("miss_a", "0"),
                rmse_b=rmse("miss_b", "0"),
                wins_a=f"count_if(miss_b - miss_a > {_WINNING_MARGIN})",
                wins_b=f"count_if(miss_a - miss_b > {_WINNING_MARGIN})",
            )
        )
        .selectExpr("*", "shared_cases - wins_a - wins_b AS tied_cases")
    )


def compute_daily_coverage(
    forecast_log_df: DataFrame, observations_df: DataFrame, max_inactive_days: int = 7
) -> DataFrame:
    """Count per day the series that were scored, skipped, scored without a report, or inactive.

    A series with no new report counts as inactive (``resting_series``) for up to ``max_inactive_days`` days
    after its last one, during which it gets no forecast.
    """
    reported_df = with_geohash(observations_df).selectExpr(
        *SERIES_DAY_KEYS, "true AS present", "false AS scored"
    )
    scored_df = forecast_log_df.selectExpr(
        *SERIES_DAY_KEYS, "false AS present", "true AS scored"
    )
    series_days_df = (
        reported_df.union(scored_df)
        .groupBy(*SERIES_DAY_KEYS)
        .agg(*to_aliased_columns(present="any(present)", scored="any(scored)"))
    )

    next_report_date = F.expr(
        "lead(if(present, effective_date, NULL)) IGNORE NULLS"
    ).over(ordered_series_window())
    inactive_days_sql = f"if(present, least({max_inactive_days:d}, datediff(next_report, effective_date) - 1), 0)"
    count_exprs = {
        "present_series": "count_if(age = 0 AND present)",
        "scored_series": "count_if(age = 0 AND present AND scored)",
        "skipped_series": "count_if(age = 0 AND NOT scored)",
        "orphan_series": "count_if(NOT present)",
        "resting_series": "count_if(age > 0)",
    }
    daily_counts_df = (
        series_days_df.withColumn("next_report", next_report_date)
        .withColumn("age", F.expr(f"explode(sequence(0, {inactive_days_sql}))"))
        .groupBy(*to_aliased_columns(effective_date="date_add(effective_date, age)"))
        .agg(*to_aliased_columns(**count_exprs))
    )
    calendar_date = DateSpan.of(forecast_log_df).each_day()
    calendar_df = forecast_log_df.sparkSession.range(1).select(
        calendar_date.alias("effective_date")
    )
    return calendar_df.join(daily_counts_df, "effective_date", "left").na.fill(
        0, list(count_exprs)
    )


def compute_population_stability(split: TimeSplit, num_bins: int = 10) -> DataFrame:
    """Compute each feature's population stability index (PSI) between the training and validation sets.

    Each category is its own bin; numeric features use equal-width bins over their training range. A
    pseudocount of 0.5 is added to every bin, so that an empty one does not make the index infinite.
    """
    train_ranges = split.train.selectExpr(
        *(f"array(double(min({f})), max({f})) AS {f}" for f in NUMERIC_FEATURES)
    ).first()
    bin_exprs = {
        feature: _bin_index_sql(feature, *train_ranges[feature], num_bins)
        for feature in NUMERIC_FEATURES
    }
    bin_counts_df = (
        select_training_rows(split.gold)
        .select(
            split.is_early.alias("is_train"),
            *CATEGORICAL_FEATURES,
            *to_aliased_columns(**bin_exprs),
        )
        .unpivot("is_train", list(FEATURES), "feature", "bin")
        .groupBy("feature", "bin")
        .agg(
            *to_aliased_columns(
                t="count_if(is_train) + 0.5D",
                v="count_if(NOT is_train) + 0.5D",
                bin_rows="count(*)",
            )
        )
    )
    # Both distributions sum to 1, so their denominators inside the logarithm cancel out.
    psi_sql = "sum(v * ln(v / t)) / sum(v) - sum(t * ln(v / t)) / sum(t)"
    return bin_counts_df.groupBy("feature").agg(
        *to_aliased_columns(
            bins="count(*)",
            stability_index=f"greatest({psi_sql}, 0D)",
            unseen_rows="sum(if(t < 1, bin_rows, 0))",
        )
    )


def _bin_index_sql(
    feature: str, min_value: float, max_value: float, num_bins: int
) -> str:
    if max_value - min_value < PRICE_TOLERANCE:
        return "'0'"
    scaled_value_sql = f"{num_bins} * ({feature} - {sql_literal(min_value)}) / {sql_literal(max_value - min_value)} + {PRICE_TOLERANCE}"
    return f"string(floor(least(greatest({scaled_value_sql}, 0), {num_bins - 1})))"
