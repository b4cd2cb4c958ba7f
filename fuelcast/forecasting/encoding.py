"""Encode gold rows as model input, with imputation values and categories learned from the training set only."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fuelcast.concurrency import run_concurrently
from fuelcast.functions.columns import to_aliased_columns
from fuelcast.functions.literals import sql_literal
from fuelcast.operators.joins import fits_broadcast, lookup_join
from fuelcast.operators.ordering import OrderedGroups, row_number
from fuelcast.operators.quantiles import Histogram, compute_column_medians
from fuelcast.schemas import (
    CATEGORICAL_FEATURES,
    COUNT,
    FEATURES,
    INTEGER,
    NUMERIC_FEATURES,
    SERIES_DAY_KEYS,
    TEXT,
    schema_of,
)
from fuelcast.workspace import materialize

INPUT_VECTOR = "model_input"
SLOT_COLUMNS = dict(
    zip(
        CATEGORICAL_FEATURES,
        ("country_slot", "fuel_slot", "brand_slot", "geohash_slot"),
    )
)
CATEGORY_SCHEMA = schema_of(feature=TEXT, category=TEXT, train_rows=COUNT, slot=INTEGER)

# The rank error of an approximate median is at most the row count divided by this value.
MEDIAN_ACCURACY = 10_000


def present(feature: str) -> str:
    """Return a SQL expression for a feature's value, or null if it is missing. NaN counts as missing."""
    return (
        feature
        if feature in CATEGORICAL_FEATURES
        else f"nanvl(double({feature}), NULL)"
    )


def estimate_medians(train: DataFrame) -> DataFrame:
    """Compute each numeric feature's ``value_count`` and ``median_estimate`` in one pass, using quantile sketches."""
    median_expr = f"percentile_approx(value, 0.5, {MEDIAN_ACCURACY})"
    by_feature = _unpivot_features(train, NUMERIC_FEATURES).groupBy("feature")
    return by_feature.agg(
        *to_aliased_columns(value_count="count(value)", median_estimate=median_expr)
    )


@dataclass(frozen=True)
class Encoding:
    """Fitted preprocessing: an imputation value per feature, and a one-hot index (``slot``) per training category.

    Indicators are ordered by feature and category, followed by the eight numeric features. ``categories`` is kept as
    a lookup DataFrame and joined, so there is no limit on cardinality and no minimum frequency.
    """

    fills: dict[str, str | float | None]
    categories: DataFrame
    input_size: int

    @classmethod
    def learn(
        cls, train: DataFrame, exact: bool = True, measured: Sequence[Histogram] = ()
    ) -> "Encoding":
        """Fit the encoding from training value counts. If ``exact`` is false, medians are approximated in one pass.

        If ``build_histograms`` has already been run on the ``present`` expressions of the numeric features, pass its
        result as ``measured``.
        """
        steps = partial(_rank_categories, train), partial(
            _compute_medians, train, exact, measured
        )
        (ranked_df, summary), medians = run_concurrently(train.sparkSession, *steps)
        fills = dict.fromkeys(FEATURES) | medians
        cardinalities = dict.fromkeys(FEATURES, 0)
        for feature, mode, cardinality in summary:
            fills[feature], cardinalities[feature] = mode, cardinality

        offsets = zip(
            CATEGORICAL_FEATURES, accumulate(cardinalities.values(), initial=0)
        )
        first_slot = (
            "CASE feature "
            + " ".join(f"WHEN '{feature}' THEN {offset}" for feature, offset in offsets)
            + " END"
        )
        categories = ranked_df.withColumn(
            "slot", F.expr(f"int({first_slot} + place - 1)")
        )
        return cls(
            fills,
            categories.select(*CATEGORY_SCHEMA.names),
            sum(cardinalities.values()) + len(NUMERIC_FEATURES),
        )

    def filled(self, feature: str) -> str:
        """Return a SQL expression for a feature with missing values imputed."""
        return f"coalesce({present(feature)}, {sql_literal(self.fills[feature])})"

    def fill_report(self, gold_df: DataFrame) -> DataFrame:
        """Return one row per feature with its imputation value and its count of missing values in ``gold_df``."""
        struct_exprs = []
        for feature, fill_value in self.fills.items():
            fill_text, fill_number = (
                (fill_value, None)
                if feature in CATEGORICAL_FEATURES
                else (None, fill_value)
            )
            struct_exprs.append(f"""named_struct(
                    'feature', '{feature}',
                    'fill_text', string({sql_literal(fill_text)}),
                    'fill_number', double({sql_literal(fill_number)}),
                    'rows_to_fill', count_if({present(feature)} IS NULL))""")
        return gold_df.agg(
            *to_aliased_columns(report=f"array({', '.join(struct_exprs)})")
        ).selectExpr("inline(report)")

    def slots(self, gold_df: DataFrame, *extra_cols: Column) -> DataFrame:
        """Return sparse model input: categorical slots (null if unseen), imputed numerics and ``extra_cols``."""
        numeric_cols = to_aliased_columns(
            **{feature: self.filled(feature) for feature in NUMERIC_FEATURES}
        )
        size_col = F.lit(self.input_size).alias("input_size")
        return self._with_slots(gold_df).select(
            *SERIES_DAY_KEYS,
            *SLOT_COLUMNS.values(),
            *numeric_cols,
            size_col,
            *extra_cols,
        )

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add the encoded features as ``INPUT_VECTOR``, the sparse vector column that the trees take as input."""
        slot_cols = to_aliased_columns(
            **{slot: f"coalesce({slot}, -1)" for slot in SLOT_COLUMNS.values()}
        )
        numeric_cols = to_aliased_columns(
            **{
                feature: f"coalesce({self.filled(feature)}, 0D)"
                for feature in NUMERIC_FEATURES
            }
        )
        vector = _build_sparse_vector(slot_cols, numeric_cols, self.input_size)
        return self._with_slots(df).select(*df.columns, vector.alias(INPUT_VECTOR))

    def _with_slots(self, df: DataFrame) -> DataFrame:
        for feature, slot in SLOT_COLUMNS.items():
            keyed_df = df.withColumn(
                "indicator", F.expr(f"string({self.filled(feature)})")
            )
            feature_categories_df = self.categories.filter(F.col("feature") == feature)
            lookup_df = feature_categories_df.selectExpr(
                "category AS indicator", f"slot AS {slot}"
            )
            if self._fits_broadcast:
                df = keyed_df.join(F.broadcast(lookup_df), "indicator", "left")
            else:
                df = lookup_join(keyed_df, lookup_df, ["indicator"])
        return df.drop("indicator")

    @cached_property
    def _fits_broadcast(self) -> bool:
        return fits_broadcast(self.categories)


def _rank_categories(train: DataFrame) -> tuple[DataFrame, list[Row]]:
    """Return each category's ``train_rows`` and rank (``place``), and each feature's mode and cardinality."""
    values_df = _unpivot_features(train, CATEGORICAL_FEATURES).filter(
        "category IS NOT NULL"
    )
    counts_df = materialize(
        values_df.groupBy("feature", "category").agg(
            *to_aliased_columns(train_rows="count(*)")
        )
    )
    ranked_df = materialize(
        OrderedGroups.of(counts_df, ["feature"], ["category"])
        .add(place=row_number())
        .rows()
    )
    summary_cols = to_aliased_columns(
        commonest="min_by(category, struct(-train_rows, category))", size="count(*)"
    )
    return ranked_df, ranked_df.groupBy("feature").agg(*summary_cols).collect()


def _compute_medians(
    train: DataFrame, exact: bool, measured: Sequence[Histogram]
) -> dict[str, float | None]:
    if exact:
        return dict(
            zip(
                NUMERIC_FEATURES,
                compute_column_medians(
                    train, [present(name) for name in NUMERIC_FEATURES], measured
                ),
            )
        )
    return dict(estimate_medians(train).drop("value_count").collect())


def _build_sparse_vector(
    slot_cols: list[Column], numeric_cols: list[Column], size: int
) -> Column:
    """Build a sparse vector of length ``size`` with 1 at each non-negative slot and ``numeric_cols`` at the end."""
    num_slots = len(slot_cols)
    numeric_indices = range(size - len(numeric_cols), size)

    # Arrow represents a vector as a plain struct, so the arrays for a whole batch can be built at once.
    @F.arrow_udf(VectorUDT())
    def assemble_vector(encoded: pa.Array) -> pa.Array:
        num_rows = len(encoded)
        columns = [column.to_numpy() for column in encoded.flatten()]
        indices = np.empty((num_rows, len(columns)), np.int32)
        values = np.ones((num_rows, len(columns)))
        indices[:, :num_slots], indices[:, num_slots:] = (
            np.transpose(columns[:num_slots]),
            numeric_indices,
        )
        values[:, num_slots:] = np.transpose(columns[num_slots:])
        valid_mask = indices >= 0
        offsets = np.r_[0, valid_mask.sum(axis=1).cumsum()].astype(np.int32)
        list_arrays = (
            pa.ListArray.from_arrays(offsets, entries[valid_mask])
            for entries in (indices, values)
        )
        fields = [
            np.zeros(num_rows, np.int8),
            np.full(num_rows, size, np.int32),
            *list_arrays,
        ]
        return pa.StructArray.from_arrays(fields, ["type", "size", "indices", "values"])

    return assemble_vector(F.struct(*slot_cols, *numeric_cols))


def _unpivot_features(train: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Unpivot to one row per training row and ``feature``, with either a ``category`` or a numeric ``value``."""
    stack_args = (
        (
            f"'{name}', {name}, double(NULL)"
            if name in CATEGORICAL_FEATURES
            else f"'{name}', string(NULL), {present(name)}"
        )
        for name in features
    )
    return train.selectExpr(
        f"stack({len(features)}, {', '.join(stack_args)}) AS (feature, category, value)"
    )
