"""Logistic regression by mini-batch gradient descent, training multiple models in shared passes over the data.

``pyspark.ml`` uses L-BFGS, which has no step size or batch fraction to tune. Here, each iteration is one Spark job
over the cached examples, and only weights and gradients move between the driver and executors. Each model can have
its own settings, scaler and training groups, and stops independently.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, DoubleType, StructType

from clickcast.distributed.workspace import materialize
from clickcast.functions.arrays import array_of
from clickcast.functions.draws import DEFAULT_SEED, random_bits
from clickcast.models import blocks
from clickcast.models.linear import LinearModel, Scaler

ALL_GROUPS = range(-(2**31), 2**31)

# Maximum number of partial sums to aggregate on the driver; above this, pre-aggregate with a shuffle.
MAX_COLLECTED_SUMS = 20_000

_SUMS_SCHEMA = (
    StructType().add("model_no", "integer").add("sums", ArrayType(DoubleType()))
)


@dataclass(frozen=True)
class DescentSettings:
    """Hyperparameters for gradient descent.

    Iteration t subtracts ``step_size / sqrt(t) * (mean batch gradient + l2 * weights)`` from the weights. From the
    second iteration on, training stops early if the update norm is below ``tolerance * max(1, norm(weights))``.
    """

    num_iterations: int = 100
    step_size: float = 10.0
    batch_fraction: float = 1.0
    l2: float = 0.01
    tolerance: float = 0.001

    def __post_init__(self):
        if (
            self.num_iterations < 0
            or self.step_size <= 0
            or not 0 < self.batch_fraction <= 1
        ):
            raise ValueError(f"out of range: {self}")

    def step_at(self, iteration: int) -> float:
        return self.step_size / math.sqrt(iteration)

    def has_converged(
        self, iteration: int, change_norm: float, weights_norm: float
    ) -> bool:
        return iteration > 1 and change_norm < self.tolerance * max(1.0, weights_norm)


@dataclass(frozen=True)
class Gradient:
    """Mean loss and gradient over a batch of ``rows`` examples, on scaled features and excluding the L2 penalty."""

    rows: int
    loss: float
    vector: np.ndarray


@dataclass(frozen=True)
class DescentState:
    """The complete training state of one model, sufficient to checkpoint and resume training."""

    model: LinearModel
    settings: DescentSettings = DescentSettings()
    groups: range = ALL_GROUPS
    iteration: int = 0
    change_norm: float = 0.0
    converged: bool = False

    @classmethod
    def start(
        cls, scaler: Scaler, settings: DescentSettings, groups: range = ALL_GROUPS
    ) -> DescentState:
        return cls(LinearModel.untrained(scaler), settings, groups)

    @property
    def finished(self) -> bool:
        return self.converged or self.iteration >= self.settings.num_iterations

    def step(self, gradient: Gradient) -> DescentState:
        """Return the state after one gradient update.

        An empty mini-batch leaves the weights unchanged; an empty full batch ends training.
        """
        iteration = self.iteration + 1
        if not gradient.rows:
            is_sampled = self.settings.batch_fraction < 1
            return (
                replace(self, iteration=iteration)
                if is_sampled
                else replace(self, converged=True)
            )
        weights = np.array(self.model.weights)
        update = self.settings.step_at(iteration) * (
            gradient.vector + self.settings.l2 * weights
        )
        weights -= update
        change_norm = math.hypot(*update)
        return replace(
            self,
            model=replace(self.model, weights=tuple(weights.tolist())),
            iteration=iteration,
            change_norm=change_norm,
            converged=self.settings.has_converged(
                iteration, change_norm, math.hypot(*weights)
            ),
        )

    def progress(self) -> dict:
        """Return a serializable checkpoint that ``resumed`` can restore."""
        return {
            "weights": self.model.weights,
            "iteration": self.iteration,
            "converged": self.converged,
        }

    def resumed(self, checkpoint: dict) -> DescentState:
        model = replace(self.model, weights=tuple(checkpoint["weights"]))
        return replace(
            self,
            model=model,
            iteration=checkpoint["iteration"],
            converged=checkpoint["converged"],
        )


def _prepare_training_rows(
    examples: DataFrame, key: str, group_col: str | None, seed: int
) -> DataFrame:
    return examples.select(
        expr(f"int({group_col or 0}) AS group_no"),
        expr("double(label) AS label"),
        random_bits(key, "batch", seed).alias("key"),
        expr("cast(features AS array<double>) AS features"),
    )


def _compute_gradients(
    df: DataFrame,
    num_partitions: int,
    sum_fn: Callable,
    states: Sequence[DescentState],
    with_loss: bool = False,
) -> list[Gradient]:
    """Run ``sum_fn`` (from ``blocks``) on each partition and reduce the results to one mean gradient per model."""
    spreads = np.array([state.model.scaler.spread for state in states], dtype=float)
    scales = np.divide(1.0, spreads, out=np.zeros_like(spreads), where=spreads > 0)
    sum_partition = partial(
        sum_fn,
        centers=np.array([state.model.scaler.center for state in states]),
        coefficients=np.array([state.model.weights for state in states]) * scales,
        group_ranges=np.array(
            [(state.groups.start, state.groups.stop) for state in states]
        ),
        fractions=np.array([state.settings.batch_fraction for state in states]),
        iterations=np.array([state.iteration + 1 for state in states]),
        with_loss=with_loss,
    )
    totals = np.zeros((len(states), 2 + scales.shape[1]))
    sums_df = df.mapInArrow(sum_partition, _SUMS_SCHEMA)
    if num_partitions * len(states) > MAX_COLLECTED_SUMS:
        sums_df = sums_df.groupBy("model_no").agg(
            array_of(f"sum(sums[{i}])" for i in range(totals.shape[1]))
        )
    for model_no, sums in sums_df.collect():
        totals[model_no] += sums
    means = totals / np.maximum(totals[:, :1], 1)
    return [
        Gradient(int(count), float(mean[1]), mean[2:] * scale)
        for count, mean, scale in zip(totals[:, 0], means, scales, strict=True)
    ]


class TrainingSet:
    """Context manager that packs examples (``label``, ``features``) into blocks and caches them.

    ``key`` names a unique column used to sample mini-batches independently of partitioning. ``group_col`` names an
    integer column for models that train on a subset of the examples. Blocks are checkpointed before caching to
    truncate the lineage: after an executor loss they are reloaded rather than recomputed, and iterations do not
    have to replan the upstream transformations.
    """

    def __init__(
        self,
        examples: DataFrame,
        key: str = "line_id",
        group_col: str | None = None,
        seed: int = DEFAULT_SEED,
    ):
        training_df = _prepare_training_rows(examples, key, group_col, seed)
        if group_col:
            training_df = training_df.sortWithinPartitions("group_no")
        self._packed = training_df.mapInArrow(blocks.pack, blocks.BLOCK_SCHEMA)

    def __enter__(self) -> TrainingSet:
        self._blocks = materialize(self._packed).persist()
        self._tasks = self._blocks.rdd.getNumPartitions()
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def gradients(
        self, states: Sequence[DescentState], with_loss: bool = False
    ) -> list[Gradient]:
        """Compute the gradient for every model's next iteration in a single pass."""
        return _compute_gradients(
            self._blocks, self._tasks, blocks.sum_gradients, states, with_loss
        )

    def iterate(self, states: Sequence[DescentState]) -> Iterator[list[DescentState]]:
        """Yield all training states after each pass until every model has finished."""
        states = list(states)
        while active_indices := [
            index for index, state in enumerate(states) if not state.finished
        ]:
            for index, gradient in zip(
                active_indices,
                self.gradients([states[i] for i in active_indices]),
                strict=True,
            ):
                states[index] = states[index].step(gradient)
            yield list(states)

    def finish(self, states: Sequence[DescentState]) -> list[DescentState]:
        """Train all models to completion and return their final states."""
        latest_states = list(states)
        for updated_states in self.iterate(states):
            latest_states = updated_states
        return latest_states

    def trace(
        self, states: Sequence[DescentState]
    ) -> Iterator[tuple[DescentState, float]]:
        """Yield each model's state and loss after every update, reusing the next gradient pass to compute the loss."""
        while states:
            evaluated = list(
                zip(states, self.gradients(states, with_loss=True), strict=True)
            )
            yield from (
                (state, gradient.loss)
                for state, gradient in evaluated
                if state.iteration
            )
            states = [
                state.step(gradient)
                for state, gradient in evaluated
                if not state.finished
            ]


def fit_incrementally(
    examples: DataFrame,
    group_col: str,
    group_numbers: Sequence[int],
    state: DescentState,
) -> Iterator[tuple[DescentState, int]]:
    """Take one gradient step per group, in order, yielding the updated state and the group's row count.

    Each example is used once, so nothing is cached; ``group_col`` should align with the table's partitioning.
    """
    training_df = _prepare_training_rows(
        examples, "line_id", group_col, DEFAULT_SEED
    ).coalesce(MAX_COLLECTED_SUMS)
    for group_no in group_numbers:
        (gradient,) = _compute_gradients(
            training_df.filter(f"group_no = {group_no}"),
            MAX_COLLECTED_SUMS,
            blocks.pack_and_sum,
            [state],
        )
        state = state.step(gradient)
        yield state, gradient.rows


def fit_logistic(
    examples: DataFrame, width: int, settings: DescentSettings
) -> DescentState:
    """Standardize the features and fit a logistic regression by gradient descent from zero weights."""
    initial_state = DescentState.start(Scaler.fit(examples, width), settings)
    with TrainingSet(examples) as training_set:
        return training_set.finish([initial_state])[0]
