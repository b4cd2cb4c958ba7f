"""Data profiling: schema drift and column statistics for bronze data, and quality summaries per layer."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.functions.columns import to_aliased_columns
from fuelcast.functions.jsontext import field_kinds, is_blank
from fuelcast.functions.literals import create_literal_df, sql_literal
from fuelcast.operators import cleaning
from fuelcast.operators.counters import compute_quality_counts
from fuelcast.operators.skew import task_count
from fuelcast.schemas import (
    BRONZE_SCHEMA,
    NUMBER,
    OPTIONAL_BRONZE_COLUMNS,
    TEXT,
    schema_of,
)


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Count malformed lines and missing, null, mistyped and unknown fields per day.

    Most lines share a few shapes (field names and types), so lines are grouped by shape and each is checked once.
    """
    shape = F.map_entries(field_kinds("raw_line"))
    shape_counts = (
        lines.filter(~is_blank("raw_line"))
        .groupBy("folder_date", shape.alias("shape"))
        .agg(*to_aliased_columns(lines="count(*)", first_line_id="min(line_id)"))
    )
    declared_fields_sql = ", ".join(
        f"named_struct('key', '{field.name}', 'value', '{'number' if field.dataType == NUMBER else 'string'}')"
        for field in BRONZE_SCHEMA
    )
    violations_sql = """transform(declared, field -> named_struct(
        'field_name', field.key,
        'problem', CASE coalesce(get(filter(shape, seen -> seen.key = field.key), 0).value, 'absent')
            WHEN field.value THEN NULL
            WHEN 'absent' THEN 'missing'
            WHEN 'null' THEN 'null_value'
            ELSE 'wrong_type'
        END))"""
    unknown_fields_sql = """transform(
        array_except(shape.key, declared.key), name -> named_struct('field_name', name, 'problem', 'unknown'))"""
    malformed_sql = "array(named_struct('field_name', '', 'problem', 'broken'))"
    problem_window = Window.partitionBy("field_name", "problem")
    return (
        shape_counts.selectExpr("*", f"array({declared_fields_sql}) AS declared")
        .selectExpr(
            "*",
            f"inline(if(shape IS NULL, {malformed_sql}, {violations_sql} || {unknown_fields_sql}))",
        )
        .filter("problem IS NOT NULL")
        .groupBy("folder_date", "field_name", "problem")
        .agg(
            *to_aliased_columns(
                line_count="sum(lines)", first_line_id="min(first_line_id)"
            )
        )
        .withColumn("first_seen", F.min("folder_date").over(problem_window))
    )


def profile_columns(bronze: DataFrame) -> DataFrame:
    """Compute null, unusable and distinct counts and min/max statistics for every bronze column in one scan."""
    stack_args = ", ".join(
        f"'{field.name}', "
        + (f"NULL, {field.name}" if field.dataType == NUMBER else f"{field.name}, NULL")
        for field in BRONZE_SCHEMA
    )
    value_counts = (
        bronze.selectExpr(
            f"stack({len(BRONZE_SCHEMA)}, {stack_args}) AS (column_name, text, number)"
        )
        .groupBy("column_name", "text", "number")
        .agg(*to_aliased_columns(copies="count(*)"))
    )
    # Ensure one output row per column even when the input is empty.
    columns_df = create_literal_df(
        bronze.sparkSession,
        [[name] for name in BRONZE_SCHEMA.names],
        schema_of(column_name=TEXT),
    )
    is_present = "(text IS NOT NULL OR number IS NOT NULL)"
    is_finite = "abs(number) < double('Infinity')"
    return (
        value_counts.unionByName(columns_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *to_aliased_columns(
                null_rows=f"coalesce(sum(copies) FILTER (WHERE NOT {is_present}), 0)",
                unusable_rows=f"coalesce(sum(copies) FILTER (WHERE trim(text) = '' OR NOT {is_finite}), 0)",
                distinct_values=f"count_if({is_present})",
                top_value_rows=f"coalesce(max(copies) FILTER (WHERE {is_present}), 0)",
                max_length="max(length(text))",
                min_value=f"min(number) FILTER (WHERE {is_finite})",
                max_value=f"max(number) FILTER (WHERE {is_finite})",
            )
        )
        .withColumn(
            "breaks_schema",
            (F.col("null_rows") > 0)
            & ~F.col("column_name").isin(*OPTIONAL_BRONZE_COLUMNS),
        )
    )


def summarize_layers(
    layers: Mapping[str, DataFrame], minimum_rows: int = 1
) -> DataFrame:
    """Return the four quality counts for each layer and whether it meets the minimum row count."""
    summaries = [
        compute_quality_counts(df).select(F.lit(name).alias("layer"), "*")
        for name, df in layers.items()
    ]
    return reduce(DataFrame.unionByName, summaries).withColumn(
        "passed", F.col("total_rows") >= minimum_rows
    )


def find_heavy_hitters(bronze: DataFrame, min_share: float = 0.0025) -> DataFrame:
    """Return exact counts for the stations, brands and event ids in at least ``min_share`` of the raw rows.

    The first pass finds candidates with only ``2 / min_share`` counters per column (Karp, Shenker and
    Papadimitriou, 2003) and has no false negatives. The second pass counts only those candidates.
    """
    keys = ["station_id", "brand", "event_id"]
    keys_df = cleaning.normalize(bronze).select(*keys)
    # A single task merges every partition's counters, so cap the partition count at the available parallelism.
    frequent_items = (
        keys_df.coalesce(task_count(bronze.sparkSession))
        .freqItems(keys, support=min_share / 2)
        .first()
    )
    candidates = {
        key: [value for value in items if value is not None]
        for key, items in zip(keys, frequent_items)
    }
    counts = (
        keys_df.select(
            *to_aliased_columns(
                **{
                    key: _null_unless_in_sql(key, values)
                    for key, values in candidates.items()
                }
            )
        )
        .unpivot([], keys, "key_name", "key_value")
        .groupBy("key_name", "key_value")
        .agg(*to_aliased_columns(estimated_rows="count(*)"))
    )
    with_total = counts.withColumn(
        "total_rows", F.sum("estimated_rows").over(Window.partitionBy("key_name"))
    )
    return with_total.filter(
        f"key_value IS NOT NULL AND estimated_rows >= {min_share!r}BD * total_rows"
    )


def _null_unless_in_sql(column: str, values: list[str]) -> str:
    return f"if({column} IN ({', '.join(map(sql_literal, values or [None]))}), {column}, NULL)"
