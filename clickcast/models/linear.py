"""Logistic regression models with no intercept. Each model includes its scaler, so it always takes raw features."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, collect_list, desc, expr, sort_array, struct

from clickcast.distributed.frames import break_codegen, create_local_df, pages
from clickcast.errors import InvalidInputError
from clickcast.functions.arrays import array_of, double_literal_sql, array_literal_sql
from clickcast.operators.feature_stats import moments
from clickcast.sources.tables import SCHEMAS

MAX_MODELS_PER_PASS = 1024

# Terms are divided by this factor before summing. The scaling is exact, and prevents very large features of
# opposite sign from overflowing to infinities whose sum is NaN.
_HEADROOM = 2.0**64
_TERMS_PER_METHOD = 7


@dataclass(frozen=True)
class Scaler:
    """Standardizes each feature as ``(value - center) / spread``, or 0 if the spread is 0."""

    center: tuple[float, ...]
    spread: tuple[float, ...]

    @classmethod
    def identity(cls, width: int) -> Scaler:
        return cls((0.0,) * width, (1.0,) * width)

    @classmethod
    def from_dict(cls, data: Mapping) -> Scaler:
        """Restore a scaler from ``dataclasses.asdict`` output, including after a JSON round trip."""
        return cls(tuple(data["center"]), tuple(data["spread"]))

    @classmethod
    def from_moments(cls, rows: Iterable[Row], width: int) -> Scaler:
        """Build a scaler from rows of ``feature_no``, ``mean`` and ``deviation``. Features with no row scale to 0."""
        center, spread = [0.0] * width, [0.0] * width
        for row in rows:
            center[row.feature_no], spread[row.feature_no] = row.mean, row.deviation
        return cls(tuple(center), tuple(spread))

    @classmethod
    def fit(cls, examples: DataFrame, width: int) -> Scaler:
        """Fit a scaler using the mean and sample standard deviation of ``features``."""
        return cls.from_moments(moments(examples).collect(), width)

    def without(self, *feature_indices: int) -> Scaler:
        """Return a copy that masks the given features by scaling them to 0."""
        spread = tuple(
            0.0 if i in feature_indices else value
            for i, value in enumerate(self.spread)
        )
        return Scaler(self.center, spread)

    def scaled(self, column: str = "features") -> Column:
        return array_of(
            (
                f"(get({column}, {i}) - {double_literal_sql(center)}) / {double_literal_sql(spread)}"
                if spread
                else "0D"
            )
            for i, (center, spread) in enumerate(
                zip(self.center, self.spread, strict=True)
            )
        )


@dataclass(frozen=True)
class LinearModel:
    """Predicts 1 if the margin (the dot product of the weights and scaled features) is positive."""

    scaler: Scaler
    weights: tuple[float, ...]

    @classmethod
    def untrained(cls, scaler: Scaler) -> LinearModel:
        return cls(scaler, (0.0,) * len(scaler.center))

    @property
    def width(self) -> int:
        return len(self.weights)

    def accepts(self, width: int) -> bool:
        return width == self.width

    def score(self, examples: DataFrame) -> DataFrame:
        """Add ``margin``, ``probability`` and ``prediction`` columns."""
        return _with_predictions(
            examples, [double_literal_sql(value) for value in self._parameters()]
        )

    def to_table(self, spark: SparkSession, model_id: int) -> DataFrame:
        """Return the model as a DataFrame with the ``linear_weights`` schema."""
        feature_params = zip(
            self.scaler.center, self.scaler.spread, self.weights, strict=True
        )
        rows = [
            (model_id, feature_no, *values)
            for feature_no, values in enumerate(feature_params)
        ]
        return create_local_df(spark, rows, SCHEMAS["linear_weights"])

    def _parameters(self) -> list[float]:
        """Flatten each feature's (center, divisor, weight). An infinite divisor scales constant features to 0."""
        divisors = [spread * _HEADROOM or float("inf") for spread in self.scaler.spread]
        return [
            value
            for term in zip(self.scaler.center, divisors, self.weights, strict=True)
            for value in term
        ]


def _with_predictions(examples: DataFrame, params_sql: Sequence[str]) -> DataFrame:
    terms = [
        f"{weight} * ((get(features, {i}) - {center}) / {divisor})"
        for i, (center, divisor, weight) in enumerate(batched(params_sql, 3))
    ]
    first_batch, *remaining_batches = batched(terms, _TERMS_PER_METHOD)
    scored = examples.withColumn("margin", expr(" + ".join(first_batch)))
    for batch in remaining_batches:
        scored = break_codegen(scored).withColumn(
            "margin", expr(" + ".join(["margin", *batch]))
        )
    return scored.withColumn("margin", col("margin") * _HEADROOM).withColumns(
        {
            "probability": expr("1 / (1 + exp(-margin))"),
            "prediction": expr("double(margin > 0)"),
        }
    )


def score_by_id(examples: DataFrame, models: Mapping[int, LinearModel]) -> DataFrame:
    """Score each example with the model matching its ``model_id``.

    All parameters are embedded in one array literal, so the generated code does not grow with the number of models.
    """
    first_model = next(iter(models.values()))
    params_sql = array_literal_sql(
        (value for model in models.values() for value in model._parameters()), "double"
    )
    stride = 3 * first_model.width
    index_sql = f"int(array_position({array_literal_sql(models, 'bigint')}, bigint(model_id))) - 1"
    with_params = examples.withColumn(
        "_model", expr(f"slice({params_sql}, ({index_sql}) * {stride} + 1, {stride})")
    )
    return _with_predictions(
        with_params, [f"get(_model, {i})" for i in range(stride)]
    ).drop("_model")


def score_with_models(
    examples: DataFrame, models: Mapping[int, LinearModel]
) -> DataFrame:
    """Score every example with every model in one pass, returning one row per example and ``model_id``."""
    return score_by_id(
        examples.selectExpr(
            "*", f"explode({array_literal_sql(models, 'bigint')}) AS model_id"
        ),
        models,
    )


def _collect_terms_by_model(weights: DataFrame) -> DataFrame:
    terms = sort_array(collect_list(struct("feature_no", "center", "spread", "weight")))
    return weights.groupBy("model_id").agg(terms.alias("terms"))


def _build_model_from_terms(terms: Sequence[Row]) -> LinearModel:
    _, center, spread, weights = zip(*terms, strict=True)
    return LinearModel(Scaler(center, spread), weights)


def load_latest_linear_model(weights: DataFrame) -> tuple[int, LinearModel]:
    """Return the highest model ID in a ``linear_weights`` table and the corresponding model."""
    latest_row = _collect_terms_by_model(weights).orderBy(desc("model_id")).first()
    if latest_row is None or any(
        value is None for term in latest_row.terms for value in term
    ):
        raise InvalidInputError("the table holds no linear model")
    return latest_row.model_id, _build_model_from_terms(latest_row.terms)


def iter_linear_model_batches(weights: DataFrame) -> Iterator[dict[int, LinearModel]]:
    """Yield all models in a ``linear_weights`` table, keyed by ID, in batches small enough to score in one pass."""
    for batch in pages(
        _collect_terms_by_model(weights), "model_id", MAX_MODELS_PER_PASS
    ):
        yield {row.model_id: _build_model_from_terms(row.terms) for row in batch}
