"""Series-level streaming jobs: daily price aggregates, next-day forecasts and forecast errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fuelcast.forecasting.registry import load_model
from fuelcast.forecasting.scoring import with_forecast
from fuelcast.functions.columns import to_aliased_columns
from fuelcast.operators.features import (
    MAX_WINDOW_ROWS,
    with_gold_features,
    series_window,
    with_geohash,
)
from fuelcast.operators.joins import null_safe_join, lookup_join
from fuelcast.schemas import (
    COUNT,
    DAY,
    INSTANT,
    NUMBER,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    SERIES_TYPES,
    TEXT,
    schema_of,
)
from fuelcast.sources.updates import PartitionedTable, Rewrite
from fuelcast.streaming.ledger import IncrementalStateTable
from fuelcast.streaming.runner import StreamJob
from fuelcast.workspace import materialize

DAILY_PRICES_SCHEMA = schema_of(
    effective_date=DAY,
    **SERIES_TYPES,
    reports=COUNT,
    avg_price=NUMBER,
    station_price_stddev=NUMBER,
    stations_count=COUNT,
    last_collected_at=INSTANT,
)
STATION_PRESENCE_SCHEMA = schema_of(effective_date=DAY, **SERIES_TYPES, station_id=TEXT)
STATION_DAYS_SCHEMA = schema_of(
    effective_date=DAY, **SERIES_TYPES, station_id=TEXT, reports=COUNT, price_sum=NUMBER
)
LIVE_FORECASTS_SCHEMA = schema_of(
    effective_date=DAY,
    **SERIES_TYPES,
    prediction_for_date=DAY,
    avg_price=NUMBER,
    moving_avg_7d=NUMBER,
    predicted_price_next_day=NUMBER,
    model_uri=TEXT,
)
ACTUALS_SCHEMA = schema_of(
    prediction_for_date=DAY, **SERIES_TYPES, reports=COUNT, price_sum=NUMBER
)
FORECAST_ERRORS_SCHEMA = schema_of(
    forecast_id=COUNT,
    model_uri=TEXT,
    prediction_for_date=DAY,
    predicted_price_next_day=NUMBER,
    reports=COUNT,
    actual_price=NUMBER,
    forecast_error=NUMBER,
    **SERIES_TYPES,
)


class StreamingDailyPrices:
    """Maintains aggregated ``prices`` per series and day. A late report updates the row for its effective date.

    Each micro-batch is aggregated separately and merged with the stored row. ``sightings`` tracks the stations
    already counted for each day, which keeps the distinct count exact across micro-batches.
    """

    def __init__(self, spark: SparkSession, job: StreamJob) -> None:
        self.job = job
        self.prices = PartitionedTable(
            spark, job.path("prices"), DAILY_PRICES_SCHEMA, "effective_date"
        )
        self.sightings = PartitionedTable(
            spark, job.path("sightings"), STATION_PRESENCE_SCHEMA, "effective_date"
        )

    def start(self, observations: DataFrame) -> StreamingQuery:
        """Start the query on a stream of silver rows."""
        reports = with_geohash(observations).select(
            *SERIES_DAY_KEYS, "station_id", "price", "collected_at_ts"
        )
        return self.job.maintain(reports, self._plan)

    def result(self) -> DataFrame:
        """Return the stored daily prices."""
        return self.prices.read()

    def _plan(self, batch: DataFrame) -> list[Rewrite]:
        partitions = self.prices.partitions_of(batch)
        batch_stations = (
            batch.filter("station_id IS NOT NULL")
            .select(*STATION_PRESENCE_SCHEMA.names)
            .distinct()
        )
        new_stations = materialize(
            null_safe_join(
                batch_stations,
                self.sightings.read(partitions),
                STATION_PRESENCE_SCHEMA.names,
                "left_anti",
            )
        )
        batch_stats = (
            batch.drop("station_id")
            .unionByName(new_stations, allowMissingColumns=True)
            .groupBy(*SERIES_DAY_KEYS)
            .agg(
                *to_aliased_columns(
                    added="count(price)",
                    mean="avg(price)",
                    variance="var_pop(price)",
                    newcomers="count(station_id)",
                    newest="max(collected_at_ts)",
                )
            )
        )
        # The combined variance is the count-weighted mean of both variances, plus a term for the difference in means.
        within_variance = (
            "share * variance + (1 - share) * pow(station_price_stddev, 2)"
        )
        updated_prices = materialize(
            null_safe_join(
                batch_stats, self.prices.read(partitions), SERIES_DAY_KEYS, "left"
            )
            .selectExpr(
                "*", "added / (added + reports) AS share", "mean - avg_price AS shift"
            )
            .select(
                *SERIES_DAY_KEYS,
                *to_aliased_columns(
                    reports="added + coalesce(reports, 0)",
                    avg_price="coalesce(avg_price + share * shift, mean)",
                    station_price_stddev=f"sqrt(coalesce({within_variance} + share * (1 - share) * shift * shift, variance))",
                    stations_count="newcomers + coalesce(stations_count, 0)",
                    last_collected_at="greatest(newest, last_collected_at)",
                ),
            )
        )
        return [
            self.sightings.append(new_stations),
            self.prices.upsert(updated_prices, SERIES_DAY_KEYS),
        ]


class StreamingForecasts:
    """Maintains ``forecasts`` for the day after each series' latest date, using one saved model.

    Features look back a fixed number of reported days, so ``recent_days`` retains only those, aggregated per
    station. Days are only ever added, so an evicted day can never re-enter the lookback window. A micro-batch
    looks up and scores only its own series, and appends only its own totals and forecasts. If it spans more days
    than the window, as a backlog can, the older days are filtered out before its reports are shuffled.
    """

    def __init__(self, spark: SparkSession, job: StreamJob, model_uri: str) -> None:
        self.job = job
        self.model = load_model(spark, model_uri)
        self.recent_days = IncrementalStateTable(
            spark,
            job.path("recent_days"),
            STATION_DAYS_SCHEMA,
            SERIES_KEYS,
            self._recent_totals,
        )
        self.forecasts = IncrementalStateTable(
            spark,
            job.path("forecasts"),
            LIVE_FORECASTS_SCHEMA,
            SERIES_KEYS,
            self._newest,
        )

    def start(self, observations: DataFrame) -> StreamingQuery:
        """Start the query on a stream of silver rows."""
        totals = with_geohash(observations).select(
            *SERIES_DAY_KEYS,
            "station_id",
            *to_aliased_columns(reports="1L", price_sum="price"),
        )
        return self.job.maintain(totals, self._plan)

    def result(self) -> DataFrame:
        """Return the stored forecasts."""
        return self.forecasts.read()

    def _plan(self, batch: DataFrame) -> list[Rewrite]:
        batch_totals = materialize(self._recent_totals(batch))
        grouped_totals = (
            self.recent_days.find(batch_totals)
            .union(batch_totals)
            .groupBy(*SERIES_DAY_KEYS)
        )
        # The intraday standard deviation is not a model feature, so zero is used as a placeholder.
        daily_aggs = {
            "avg_price": "sum(price_sum) / sum(reports)",
            "station_price_stddev": "0D",
        }
        gold = with_gold_features(
            grouped_totals.agg(
                *to_aliased_columns(
                    **daily_aggs, stations_count="count(DISTINCT station_id)"
                )
            )
        )
        latest_forecasts = with_forecast(
            gold.filter("target_next_day_price IS NULL"), self.model
        )
        return [
            self.recent_days.add(batch_totals, combined=True),
            self.forecasts.add(latest_forecasts),
        ]

    def _recent_totals(self, partial_totals: DataFrame) -> DataFrame:
        frame_starts = materialize(self._frame_starts(partial_totals))
        recent_totals = lookup_join(partial_totals, frame_starts, SERIES_KEYS).filter(
            "frame_start IS NULL OR effective_date >= frame_start"
        )
        return recent_totals.groupBy(*SERIES_DAY_KEYS, "station_id").agg(
            *to_aliased_columns(reports="sum(reports)", price_sum="sum(price_sum)")
        )

    @staticmethod
    def _frame_starts(partial_totals: DataFrame) -> DataFrame:
        """Return the start date of the latest lookback window for each series with enough days to fill it.

        Reported days are packed into 64-bit bitmaps so that only a few rows per series are shuffled.
        """
        epoch_day = "unix_date(effective_date)"
        day_bitmaps = (
            partial_totals.filter("effective_date IS NOT NULL")
            .groupBy(*SERIES_KEYS, *to_aliased_columns(first_day=f"{epoch_day} & -64"))
            .agg(
                *to_aliased_columns(reported=f"bit_or(shiftleft(1L, {epoch_day} & 63))")
            )
        )
        running_day_count = F.sum(F.bit_count("reported")).over(
            series_window().orderBy(F.desc("first_day"))
        )
        day_offsets = "filter(sequence(0, 63), bit -> bit_get(reported, bit) = 1)"
        return (
            day_bitmaps.withColumn("surplus", running_day_count - MAX_WINDOW_ROWS)
            .filter("surplus >= 0 AND surplus < bit_count(reported)")
            .select(
                *SERIES_KEYS,
                *to_aliased_columns(
                    frame_start=f"date_from_unix_date(first_day + get({day_offsets}, int(surplus)))"
                ),
            )
        )

    @staticmethod
    def _newest(forecasts: DataFrame) -> DataFrame:
        return forecasts.withColumn(
            "age", F.row_number().over(series_window().orderBy(F.desc("load")))
        ).filter("age = 1")


class StreamingForecastErrors:
    """Maintains forecast ``errors`` against the mean observed price, whichever side arrives first.

    Observations are aggregated into running ``actuals`` per series and day before being joined to forecasts.
    """

    def __init__(self, spark: SparkSession, job: StreamJob) -> None:
        self.job = job
        self.actuals = PartitionedTable(
            spark, job.path("actuals"), ACTUALS_SCHEMA, "prediction_for_date"
        )
        self.errors = PartitionedTable(
            spark, job.path("errors"), FORECAST_ERRORS_SCHEMA, "prediction_for_date"
        )

    def start(self, forecasts: DataFrame, observations: DataFrame) -> StreamingQuery:
        """Start the query on a stream of logged forecasts and a stream of silver rows."""
        prices = with_geohash(observations).selectExpr(
            *SERIES_KEYS, "effective_date AS prediction_for_date", "price"
        )
        combined_stream = forecasts.drop("effective_date").unionByName(
            prices, allowMissingColumns=True
        )
        return self.job.maintain(combined_stream, self._plan)

    def result(self) -> DataFrame:
        """Return one row per forecast, with the actual price and error based on the observations so far."""
        return self.errors.read().drop(*SERIES_KEYS)

    def _plan(self, batch: DataFrame) -> list[Rewrite]:
        join_keys = [*SERIES_KEYS, "prediction_for_date"]
        partitions = self.errors.partitions_of(batch)
        prices = batch.filter("forecast_id IS NULL").selectExpr(
            *join_keys, "1L AS reports", "price AS price_sum"
        )
        actuals = materialize(
            self.actuals.read(partitions)
            .unionByName(prices)
            .groupBy(*join_keys)
            .agg(
                *to_aliased_columns(reports="sum(reports)", price_sum="sum(price_sum)")
            )
        )
        forecast_columns = [
            *join_keys,
            "forecast_id",
            "model_uri",
            "predicted_price_next_day",
        ]
        new_forecasts = batch.filter("forecast_id IS NOT NULL").select(
            *forecast_columns
        )
        errors = (
            lookup_join(
                self.errors.read(partitions)
                .select(*forecast_columns)
                .union(new_forecasts),
                actuals,
                join_keys,
            )
            .withColumn("actual_price", F.expr("price_sum / reports"))
            .withColumn(
                "forecast_error", F.expr("predicted_price_next_day - actual_price")
            )
            .na.fill(0, ["reports"])
        )
        return [Rewrite(self.actuals, actuals), Rewrite(self.errors, errors)]
