"""Table schemas, key columns and feature columns."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
NUMBER = DoubleType()
COUNT = LongType()
INTEGER = IntegerType()
DAY = DateType()
INSTANT = TimestampType()
FLAG = BooleanType()

# Prices are comparable only within a market. Forecasts are made per series.
MARKET_KEYS = ("country_code", "fuel_type")
SERIES_KEYS = (*MARKET_KEYS, "brand", "geohash")
SERIES_DAY_KEYS = ("effective_date", *SERIES_KEYS)
# A pump is one fuel type at one station.
PUMP = ("station_id", "fuel_type")
PUMP_DAY_KEYS = (*PUMP, "effective_date")
POSITION_COLUMNS = ("latitude", "longitude")

CATEGORICAL_FEATURES = SERIES_KEYS
NUMERIC_FEATURES = (
    "avg_price",
    "moving_avg_7d",
    "moving_avg_30d",
    "volatility_7d",
    "lag_1d_price",
    "stations_count",
    "day_of_week",
    "is_weekend",
)
FEATURES = (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES)
LABEL = "target_next_day_price"


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SERIES_TYPES = dict.fromkeys(SERIES_KEYS, TEXT)

_REPORT_TYPES = {
    "event_id": TEXT,
    "country_code": TEXT,
    "region_code": TEXT,
    "city": TEXT,
    "station_id": TEXT,
    "brand": TEXT,
    "fuel_type": TEXT,
    "currency": TEXT,
    "price": NUMBER,
    "tax_percent": NUMBER,
    "latitude": NUMBER,
    "longitude": NUMBER,
}

BRONZE_SCHEMA = schema_of(
    **_REPORT_TYPES, effective_date=TEXT, collected_at=TEXT, source_api=TEXT
)
# All other bronze columns are required. Readers do not enforce this; quality checks report violations.
OPTIONAL_BRONZE_COLUMNS = ("tax_percent",)

SILVER_SCHEMA = schema_of(
    **_REPORT_TYPES,
    effective_date=DAY,
    collected_at_ts=INSTANT,
    source_api=TEXT,
    ingested_at=INSTANT,
)
# Columns of a normalized report: the silver columns without the ingestion timestamp.
REPORT_COLUMNS = tuple(name for name in SILVER_SCHEMA.names if name != "ingested_at")

GOLD_SCHEMA = schema_of(
    effective_date=DAY,
    **SERIES_TYPES,
    avg_price=NUMBER,
    station_price_stddev=NUMBER,
    stations_count=COUNT,
    moving_avg_7d=NUMBER,
    moving_avg_30d=NUMBER,
    volatility_7d=NUMBER,
    lag_1d_price=NUMBER,
    target_next_day_price=NUMBER,
    day_of_week=INTEGER,
    is_weekend=INTEGER,
)

PREDICTIONS_SCHEMA = schema_of(
    effective_date=DAY,
    **SERIES_TYPES,
    prediction_for_date=DAY,
    predicted_price_next_day=NUMBER,
    model_uri=TEXT,
)

FORECAST_LOG_SCHEMA = StructType(
    [StructField("forecast_id", COUNT), *PREDICTIONS_SCHEMA]
)

PRICE_RULES_SCHEMA = schema_of(
    country_code=TEXT, fuel_type=TEXT, min_price=NUMBER, max_price=NUMBER
)

LANDING_LINES_SCHEMA = schema_of(
    line_id=COUNT, folder_date=DAY, file_name=TEXT, raw_line=TEXT
)

STATION_PROFILES_SCHEMA = schema_of(
    station_id=TEXT,
    fuel_type=TEXT,
    country_code=TEXT,
    region_code=TEXT,
    city=TEXT,
    brand=TEXT,
    currency=TEXT,
    latitude=NUMBER,
    longitude=NUMBER,
    base_price=NUMBER,
    tax_percent=NUMBER,
)
