"""A second-order factorization machine (Rendle, 2010) for binary classification over sparse binary features.

Each feature has a linear weight and a short vector of latent factors. Each pair of co-occurring features contributes
the inner product of their factors, so the model can learn interactions that neither feature captures alone. The sum
over all pairs is half of (the square of the sum minus the sum of the squares), which takes linear time to compute.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil, log
from typing import NamedTuple

import numpy as np

from throng.llm.tasks import concat_ranges, run_start_mask

_ENTRY_BATCH_SIZE = 100_000
_FEATURE_BATCH_SIZE = 100_000

# Minimum number of sweeps over all features. Every partition is visited the same number of times.
_NUM_SWEEPS = 8
_POWER_ITERATIONS = 4

_INITIAL_SQUARED_GRADIENT = 1e-6


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for mini-batch AdaGrad on the logistic loss.

    `penalty` is the L1 penalty on weights and `factor_penalty` the group lasso penalty on each feature's factors,
    both relative to the loss summed over all examples. They keep uninformative features at exactly zero.
    Each step drops a `dropout` fraction of the features, so a feature that usually co-occurs with others learns
    to be predictive on its own.
    """

    factors: int = 8
    steps: int = 600
    batch_size: int = 1024
    rate: float = 1.0
    factor_rate: float = 0.1
    dropout: float = 0.3
    penalty: float = 0.2
    factor_penalty: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class Examples:
    """Sparse labelled examples: `features` concatenates their feature ids, and `lengths` is the count per example."""

    lengths: np.ndarray
    features: np.ndarray
    labels: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.labels)), self.lengths)

    def pieces(self) -> list["Examples"]:
        """Split the examples into contiguous chunks to limit memory usage."""
        offsets = np.cumulative_sum(self.lengths, include_initial=True)
        bounds = pairwise(
            [
                *np.flatnonzero(run_start_mask(offsets[:-1] // _ENTRY_BATCH_SIZE)),
                len(self.labels),
            ]
        )
        return [
            Examples(
                self.lengths[a:b],
                self.features[offsets[a] : offsets[b]],
                self.labels[a:b],
            )
            for a, b in bounds
        ]

    def sample(self, rng: np.random.Generator, size: int) -> "Examples":
        batch = rng.choice(len(self.labels), min(size, len(self.labels)), replace=False)
        lengths = self.lengths[batch]
        ends = np.cumsum(self.lengths)[batch]
        entries = np.repeat(ends - lengths, lengths) + concat_ranges(lengths)
        return Examples(
            lengths, self.features[entries].astype(np.intp), self.labels[batch]
        )

    def thinned(self, rng: np.random.Generator, dropout: float) -> "Examples":
        return self._where(rng.random(len(self.features), np.float32) >= dropout)

    def select(self, feature_index: np.ndarray) -> "Examples":
        """Remap feature ids through `feature_index`, dropping unmapped features. Requires at least one example."""
        lengths, features = [], []
        for chunk in self.pieces():
            filtered = chunk._where(feature_index[chunk.features] >= 0)
            lengths.append(filtered.lengths)
            features.append(feature_index[filtered.features])
        return Examples(np.concatenate(lengths), np.concatenate(features), self.labels)

    def _where(self, mask: np.ndarray) -> "Examples":
        entries = np.flatnonzero(mask)
        lengths = np.diff(np.searchsorted(entries, np.cumsum(self.lengths)), prepend=0)
        return Examples(lengths, self.features[entries], self.labels)


class TrainingState(NamedTuple):
    """State passed between sweeps: model parameters for the `known` features, AdaGrad accumulators and the RNG."""

    known: np.ndarray
    parameters: tuple[np.ndarray, np.ndarray, np.ndarray]
    squares: tuple[np.ndarray, np.ndarray]
    random: np.random.Generator


Sweep = Callable[[Examples], TrainingState]


def _run_sweep_locally(load: Callable[[], Examples], sweep: Sweep) -> TrainingState:
    return sweep(load())


@dataclass(frozen=True)
class FactorizationMachine:
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(
        self, rows: np.ndarray, features: np.ndarray, num_examples: int
    ) -> np.ndarray:
        """Predict the probability of label 1 for each example, where example `rows[i]` has feature `features[i]`."""
        return self._forward(rows, features, num_examples)[0]

    def in_use(self) -> np.ndarray:
        """Return a mask of the features with a nonzero weight or factor. The rest do not affect predictions."""
        return (self.weights != 0) | self.factors.any(axis=0)

    def select(self, features: np.ndarray) -> "FactorizationMachine":
        return FactorizationMachine(
            self.bias.copy(),
            self.weights[features],
            self.factors.take(features, axis=1),
        )

    @classmethod
    def fit(
        cls,
        partitions: Sequence,
        num_examples: int,
        num_positives: int,
        penalty_scales: np.ndarray,
        config: TrainingConfig,
        run_sweep: Callable[..., TrainingState] = _run_sweep_locally,
    ) -> tuple[np.ndarray, "FactorizationMachine"]:
        """Train on one partition at a time, and return the ids of the nonzero features and the model over them.

        `run_sweep(partition, sweep)` applies a sweep to a partition's examples, wherever they are stored. By default,
        a partition is a callable that loads its examples into the current process.

        `penalty_scales` (each at least 1) multiply the penalty on each feature's weight. Most features stay at zero,
        so each sweep first computes the gradient of all features over a partition, then updates only the active set.
        No weights or factors are allocated for the other features.

        If the examples do not cover both labels, only the bias is informative. With no examples, all scores are near 0.
        """
        prior_odds = (num_positives + 0.01) / (num_examples - num_positives + 1)
        state = TrainingState(
            known=np.zeros(0, np.intp),
            parameters=(
                np.log([prior_odds]),
                np.zeros(0),
                np.zeros((config.factors, 0)),
            ),
            squares=(np.full(1, _INITIAL_SQUARED_GRADIENT), np.zeros((2, 0))),
            random=np.random.default_rng(config.seed),
        )
        schedule = (
            list(partitions) * ceil(_NUM_SWEEPS / len(partitions))
            if num_examples
            else []
        )
        for partition in schedule:
            num_steps = ceil(config.steps / len(schedule))
            state = run_sweep(
                partition,
                partial(
                    cls._sweep, state, num_examples, penalty_scales, config, num_steps
                ),
            )
        model = cls(*state.parameters)
        nonzero = np.flatnonzero(model.in_use())
        return state.known[nonzero], model.select(nonzero)

    @classmethod
    def _sweep(
        cls,
        state: TrainingState,
        num_examples: int,
        penalty_scales: np.ndarray,
        config: TrainingConfig,
        num_steps: int,
        partition: Examples,
    ) -> TrainingState:
        if not len(partition.labels):
            return state
        prev_known, parameters, (bias_accum, feature_accum), rng = state
        model, num_features = cls(*parameters), len(penalty_scales)
        is_interacting, abs_gradients = model._look_at_all(
            partition, prev_known, num_features, rng, config.dropout
        )
        is_candidate = (penalty_scales == 1) | (
            abs_gradients
            > config.penalty * len(partition.labels) / num_examples * penalty_scales
        )
        del abs_gradients
        known = np.union1d(prev_known, np.flatnonzero(is_interacting | is_candidate))
        weights, factors = (
            _reindex_values(values, prev_known, known, 0.0)
            for values in (model.weights, model.factors)
        )
        model, feature_accum = cls(model.bias, weights, factors), _reindex_values(
            feature_accum, prev_known, known, _INITIAL_SQUARED_GRADIENT
        )
        # All-zero factors have zero gradient, so they need random initialization.
        needs_init = is_interacting[known] & ~model.factors.any(axis=0)
        model.factors[:, needs_init] = rng.normal(
            0, 0.05, (config.factors, needs_init.sum())
        )
        active = np.flatnonzero(model.in_use() | is_candidate[known])
        submodel = model.select(active)
        active_accum = feature_accum.take(active, axis=1)
        active_scales = penalty_scales[known[active]]
        examples = partition.select(_build_feature_index(known[active], num_features))
        for _ in range(num_steps):
            batch = examples.sample(rng, config.batch_size).thinned(rng, config.dropout)
            submodel._step(
                batch,
                (bias_accum, *active_accum),
                len(batch.labels) / num_examples,
                active_scales,
                config,
            )
        model.weights[active] = submodel.weights
        model.factors[:, active], feature_accum[:, active] = (
            submodel.factors,
            active_accum,
        )
        return TrainingState(
            known,
            (submodel.bias, model.weights, model.factors),
            (bias_accum, feature_accum),
            rng,
        )

    def _look_at_all(
        self,
        examples: Examples,
        known: np.ndarray,
        num_features: int,
        rng: np.random.Generator,
        dropout: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return an interaction mask and absolute weight gradients for all features. The model covers only `known`."""
        chunks = [chunk.thinned(rng, dropout) for chunk in examples.pieces()]
        errors = self._errors(chunks, known, num_features)
        is_interacting = _detect_interacting_features(chunks, errors, num_features, rng)
        gradients = np.zeros(num_features)
        for chunk, error in zip(chunks, errors):
            np.add.at(gradients, chunk.features, np.repeat(error, chunk.lengths))
        return is_interacting, abs(gradients)

    def _errors(
        self, chunks: list[Examples], known: np.ndarray, num_features: int
    ) -> list[np.ndarray]:
        nonzero = np.flatnonzero(self.in_use())
        submodel = self.select(nonzero)
        feature_index = _build_feature_index(known[nonzero], num_features)
        selected = (chunk.select(feature_index) for chunk in chunks)
        return [
            submodel.probabilities(chunk.rows, chunk.features, len(chunk.labels))
            - chunk.labels
            for chunk in selected
        ]

    def _step(
        self,
        batch: Examples,
        accumulators: tuple,
        batch_fraction: float,
        penalty_scales: np.ndarray,
        config: TrainingConfig,
    ) -> None:
        gradients = self._gradients(batch.rows, batch.features, batch.labels)
        learning_rates = config.factor_rate, config.rate, config.factor_rate
        penalties = (
            0.0,
            config.penalty * batch_fraction * penalty_scales,
            config.factor_penalty * batch_fraction,
        )
        for args in zip(
            (self.bias, self.weights, self.factors),
            gradients,
            accumulators,
            learning_rates,
            penalties,
        ):
            _descend(*args)

    def _forward(
        self, rows: np.ndarray, features: np.ndarray, num_examples: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each example's predicted probability and factor sums."""
        factor_sums = np.array(
            [
                np.bincount(rows, factor[features], num_examples)
                for factor in self.factors
            ]
        )
        unary_terms = self.weights - (self.factors**2).sum(axis=0) / 2
        logits = (
            self.bias
            + np.bincount(rows, unary_terms[features], num_examples)
            + (factor_sums**2).sum(axis=0) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, factor_sums

    def _gradients(
        self, rows: np.ndarray, features: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        probabilities, factor_sums = self._forward(rows, features, len(labels))
        errors = probabilities - labels
        num_features = len(self.weights)
        weight_gradients = np.bincount(features, errors[rows], num_features)
        weighted_sums = [
            np.bincount(features, (errors * factor_sum)[rows], num_features)
            for factor_sum in factor_sums
        ]
        factor_gradients = (
            np.reshape(weighted_sums, self.factors.shape)
            - weight_gradients * self.factors
        )
        return errors.sum(keepdims=True), weight_gradients, factor_gradients


def _build_feature_index(features: np.ndarray, num_features: int) -> np.ndarray:
    """Map each feature id to its position in `features`, or -1 if absent, using the smallest dtype that fits."""
    feature_index = np.full(num_features, -1, np.min_scalar_type(-len(features) - 1))
    feature_index[features] = np.arange(len(features))
    return feature_index


def _reindex_values(
    values: np.ndarray,
    features: np.ndarray,
    new_features: np.ndarray,
    fill_value: float,
) -> np.ndarray:
    """Reindex `values` from `features` to the sorted superset `new_features`, filling gaps with `fill_value`."""
    reindexed = np.full((*values.shape[:-1], len(new_features)), fill_value)
    reindexed[..., np.searchsorted(new_features, features)] = values
    return reindexed


def _detect_interacting_features(
    chunks: list[Examples],
    errors: list[np.ndarray],
    num_features: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return a mask of the features whose interactions significantly explain the errors, regardless of main effects.

    Each feature starts with a random trial factor. Each power iteration replaces it with its gradient, normalized
    by the gradient's noise and cubed, so that truly interacting features amplify each other relative to the rest.
    """
    mean = np.concatenate(errors).mean()
    variance = np.concatenate(errors).var()
    trial_factors = rng.normal(size=num_features)
    is_interacting = np.zeros(num_features, bool)
    totals = np.empty((5, num_features))
    for _ in range(_POWER_ITERATIONS):
        totals.fill(0)
        for chunk, error in zip(chunks, errors):
            rows = chunk.rows
            features = chunk.features.astype(np.intp)
            # Normalize by length so that examples with more feature pairs do not carry more weight.
            row_weights = 1 / np.maximum(chunk.lengths, 1)
            # Floor the noise at the overall variance: large errors are rare, so a feature may see none by chance.
            residuals = ((error - mean) * row_weights)[rows]
            noise = (np.maximum((error - mean) ** 2, variance) * row_weights**2)[rows]
            entry_factors = trial_factors[features]
            other_sums = (
                np.bincount(rows, entry_factors, len(error))[rows] - entry_factors
            )
            for total, values in zip(
                totals,
                (
                    residuals,
                    residuals * other_sums,
                    noise,
                    noise * other_sums,
                    noise * other_sums**2,
                ),
            ):
                np.add.at(total, features, values)
        for block in (
            slice(start, start + _FEATURE_BATCH_SIZE)
            for start in range(0, num_features, _FEATURE_BATCH_SIZE)
        ):
            (
                weight_gradient,
                factor_gradient,
                total_noise,
                first_moment,
                second_moment,
            ) = totals[:, block]
            # Subtract the mean contribution of co-occurring features, which the linear weight accounts for.
            baseline = first_moment / (total_noise + 1e-30)
            z_scores = (factor_gradient - baseline * weight_gradient) / np.sqrt(
                np.maximum(
                    second_moment - baseline * first_moment, 1e-9 * second_moment
                )
                + 1e-12
            )
            # Accumulate across iterations, since the two features of a pair may score highly in alternation.
            is_interacting[block] |= z_scores**2 > 2 * log(
                _POWER_ITERATIONS * _NUM_SWEEPS * (num_features + 1)
            )
            trial_factors[block] = z_scores**3
    return is_interacting


def _descend(
    parameters: np.ndarray,
    gradient: np.ndarray,
    accumulator: np.ndarray,
    learning_rate: float,
    penalty: float | np.ndarray,
) -> None:
    """Apply one proximal AdaGrad update in place. A feature's parameters share a step size and shrink as a group."""
    accumulator += (np.atleast_2d(gradient) ** 2).sum(axis=0)
    step_size = learning_rate / np.sqrt(accumulator + 1)
    parameters -= step_size * gradient
    norms = np.linalg.norm(np.atleast_2d(parameters), axis=0)
    parameters *= np.maximum(norms - step_size * penalty, 0) / np.maximum(norms, 1e-300)
