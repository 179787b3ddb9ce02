"""Gradient descent as a ``pyspark.ml`` stage, for use with ``Pipeline``, ``CrossValidator`` and ML persistence."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters, shared
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from clickcast.errors import InvalidInputError
from clickcast.functions.draws import DEFAULT_SEED
from clickcast.models.descent import DescentState, DescentSettings, TrainingSet
from clickcast.models.linear import LinearModel, Scaler
from clickcast.models.tuning import LOGISTIC_SPACE


def _make_param_setter(name: str) -> Callable:
    def set_value(stage: Params, value) -> Params:
        return stage._set(**{name: value})

    set_value.__doc__ = f"Sets the value of ``{name}`` and returns the stage."
    return set_value


class _GradientDescentParams(
    shared.HasFeaturesCol,
    shared.HasRawPredictionCol,
    shared.HasProbabilityCol,
    shared.HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    setFeaturesCol = _make_param_setter("featuresCol")
    setRawPredictionCol = _make_param_setter("rawPredictionCol")
    setProbabilityCol = _make_param_setter("probabilityCol")
    setPredictionCol = _make_param_setter("predictionCol")

    def _feature_array(self, dataset: DataFrame) -> Column:
        """Return the features column as an array, converting from an ML vector if needed."""
        name = self.getFeaturesCol()
        return (
            vector_to_array(col(name))
            if isinstance(dataset.schema[name].dataType, VectorUDT)
            else col(name)
        )


class GradientDescentClassifier(
    Estimator,
    _GradientDescentParams,
    shared.HasLabelCol,
    shared.HasMaxIter,
    shared.HasStepSize,
    shared.HasRegParam,
    shared.HasTol,
    shared.HasStandardization,
    shared.HasSeed,
):
    """Logistic regression without an intercept. Default parameters match those of the booking job."""

    miniBatchFraction = Param(
        Params._dummy(),
        "miniBatchFraction",
        "share of rows per batch",
        TypeConverters.toFloat,
    )
    keyCol = Param(
        Params._dummy(),
        "keyCol",
        "column that batches are drawn by; if unset, rows with equal features share their batches",
        TypeConverters.toString,
    )

    setLabelCol = _make_param_setter("labelCol")
    setKeyCol = _make_param_setter("keyCol")
    setMaxIter = _make_param_setter("maxIter")
    setStepSize = _make_param_setter("stepSize")
    setMiniBatchFraction = _make_param_setter("miniBatchFraction")
    setRegParam = _make_param_setter("regParam")
    setTol = _make_param_setter("tol")
    setStandardization = _make_param_setter("standardization")
    setSeed = _make_param_setter("seed")

    def __init__(self, **params):
        super().__init__()
        defaults = LOGISTIC_SPACE.default
        self._setDefault(
            maxIter=defaults.num_iterations,
            stepSize=defaults.step_size,
            miniBatchFraction=defaults.batch_fraction,
            regParam=defaults.l2,
            tol=defaults.tolerance,
            seed=DEFAULT_SEED,
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> GradientDescentModel:
        features = self._feature_array(dataset)
        sampling_key = (
            col(self.getOrDefault(self.keyCol)) if self.isSet(self.keyCol) else features
        )
        examples = dataset.withColumns(
            {
                "features": features,
                "label": col(self.getLabelCol()),
                "key": sampling_key,
            }
        )
        num_features = _validate_and_count_features(examples)
        scaler = (
            Scaler.fit(examples, num_features)
            if self.getStandardization()
            else Scaler.identity(num_features)
        )
        fraction = self.getOrDefault(self.miniBatchFraction)
        settings = DescentSettings(
            self.getMaxIter(),
            self.getStepSize(),
            fraction,
            self.getRegParam(),
            self.getTol(),
        )
        with TrainingSet(examples, "key", seed=self.getSeed()) as training_set:
            (final_state,) = training_set.finish([DescentState.start(scaler, settings)])
        model = GradientDescentModel(
            center=scaler.center,
            spread=scaler.spread,
            weights=final_state.model.weights,
        )
        return self._copyValues(model)


def _validate_and_count_features(examples: DataFrame) -> int:
    """Validate that all rows have finite, equal-length features and a 0 or 1 label, then return the feature count."""
    stats = examples.selectExpr(
        "min(array_size(features)) AS narrowest",
        "max(array_size(features)) AS widest",
        "count_if(forall(features, value -> abs(value) < double('inf')) IS NOT TRUE) AS bad_features",
        "count_if((label IN (0, 1)) IS NOT TRUE) AS bad_labels",
    ).first()
    if stats.bad_features:
        raise InvalidInputError(
            f"{stats.bad_features} rows have features that are null, NaN or infinite"
        )
    if stats.bad_labels:
        raise InvalidInputError(
            f"{stats.bad_labels} rows have a label other than 0 or 1"
        )
    if not stats.widest:
        raise InvalidInputError("there are no rows with features to fit")
    if stats.narrowest < stats.widest:
        raise InvalidInputError(
            f"rows have from {stats.narrowest} to {stats.widest} features"
        )
    return stats.widest


class GradientDescentModel(Model, _GradientDescentParams):
    """Fitted model that adds per-class margin and probability vectors and a prediction, like Spark's classifiers."""

    center = Param(
        Params._dummy(),
        "center",
        "value subtracted from each feature",
        TypeConverters.toListFloat,
    )
    spread = Param(
        Params._dummy(),
        "spread",
        "divisor of each centered feature",
        TypeConverters.toListFloat,
    )
    weights = Param(
        Params._dummy(),
        "weights",
        "weight of each scaled feature",
        TypeConverters.toListFloat,
    )

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    @property
    def linear_model(self) -> LinearModel:
        center, spread, weights = (
            tuple(self.getOrDefault(name)) for name in ("center", "spread", "weights")
        )
        return LinearModel(Scaler(center, spread), weights)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        examples = dataset.select(
            struct("*").alias("row"), self._feature_array(dataset).alias("features")
        )
        return self.linear_model.score(examples).select(
            "row.*",
            array_to_vector(expr("array(-margin, margin)")).alias(
                self.getRawPredictionCol()
            ),
            array_to_vector(expr("array(1 - probability, probability)")).alias(
                self.getProbabilityCol()
            ),
            col("prediction").alias(self.getPredictionCol()),
        )
