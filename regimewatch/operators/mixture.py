"""Full-covariance Gaussian mixture models, fitted on the whole dataset with expectation-maximisation (EM).

MLlib's ``GaussianMixture`` supports neither covariance regularisation nor warm starts. Interpolated series
need regularisation because their shocks concentrate on single values, and retraining needs warm starts. Each EM
iteration here is therefore one ``moments`` pass over the cached points (Dempster, Laird and Rubin, 1977).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame

from regimewatch.functions.gaussian import peak_and_whitening
from regimewatch.operators.moments import (
    FeatureBlocks,
    SummaryFunction,
    cached_points,
    nearest_centre_sums,
    posterior_sums,
)
from regimewatch.schema import SEED

# Avoids division by zero for an empty component.
_MIN_COMPONENT_MASS = 1e-14
# Initial centres are sampled from the centroids of this many candidate clusters, which cover all rows.
_N_SEED_CANDIDATES = 64
_KMEANS_ITERATIONS = 10
# Over-relaxed EM saves passes during initialisation. Step sizes below 2 converge (Peters and Walker, 1978).
_INIT_STEP_SIZE = 1.8


@dataclass(frozen=True)
class FitSettings:
    """Hyperparameters for fitting a mixture."""

    regularisation: float = 1e-4
    """Added to the diagonal of every covariance matrix."""
    tolerance: float = 1e-3
    """Convergence threshold on the change in mean log-likelihood."""
    max_iterations: int = 100
    seed: int = SEED
    n_starts: int = 4
    """Number of k-means initialisations to run EM from. The one with the highest likelihood is kept."""


@dataclass(frozen=True, eq=False)
class Mixture:
    """Gaussian mixture parameters. The first axis of each array is the component."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def from_moments(
        cls, moment_sums: np.ndarray, origins: np.ndarray, regularisation: float
    ) -> Mixture:
        """Estimate the parameters (M-step) from each component's moment sums about its row of ``origins``."""
        n_features = origins.shape[1]
        mass = moment_sums[:, :1] + _MIN_COMPONENT_MASS
        offsets, second_moments = np.split(
            moment_sums[:, 1:] / mass, [n_features], axis=1
        )
        raw_cov = (
            second_moments.reshape(-1, n_features, n_features)
            - offsets[:, :, None] * offsets[:, None, :]
        )
        covariances = (raw_cov + raw_cov.mT) / 2 + regularisation * np.eye(n_features)
        return cls(mass[:, 0] / mass.sum(), origins + offsets, covariances)

    def posterior_summary(self) -> SummaryFunction:
        """Return a function that runs the E-step on a block of points with these parameters."""
        log_peaks, whitenings = zip(
            *map(peak_and_whitening, self.weights, self.covariances)
        )
        return partial(
            posterior_sums, np.array(log_peaks), self.means, np.array(whitenings)
        )

    def take(self, components: Sequence[int]) -> Mixture:
        """Return a mixture of the selected components, in the given order."""
        indices = list(components)
        return Mixture(
            self.weights[indices], self.means[indices], self.covariances[indices]
        )


@dataclass(frozen=True)
class MixtureFit:
    """Result of the last EM iteration."""

    mixture: Mixture
    """Parameters at the start of the iteration, for which the log-likelihood was computed."""
    updated: Mixture
    """Parameters after the iteration's M-step."""
    mean_log_likelihood: float
    n_rows: int
    n_iterations: int


def fit_mixtures(
    df: DataFrame,
    features: Sequence[str],
    component_counts: Sequence[int],
    settings: FitSettings = FitSettings(),
) -> list[MixtureFit]:
    """Fit one mixture for each of the ascending ``component_counts``, sharing passes over the data.

    Every step, including initialisation, uses sums over all rows, so results do not depend on row ids or partitioning.
    """
    with cached_points(df, features) as points:
        fits = _run_em(
            points, _initialize_mixtures(points, component_counts, settings), settings
        )
        for index in range(1, len(fits)):
            fits[index] = _refit_if_worse(
                fits[index - 1], fits[index], points, settings
            )
    return fits


def refine_mixture(
    df: DataFrame,
    features: Sequence[str],
    initial_mixture: Mixture,
    settings: FitSettings = FitSettings(),
) -> MixtureFit:
    """Warm-start EM from existing parameters, preserving the component order."""
    with cached_points(df, features) as points:
        return _run_em(points, [initial_mixture], settings)[0]


def kmeans(
    df: DataFrame,
    features: Sequence[str],
    centres: np.ndarray,
    max_iterations: int = 20,
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm from ``centres``. Return the final centres and the last assignment's cluster sizes."""
    with cached_points(df, features) as points:
        (centres,), (moment_sums,) = _run_lloyd(points, [centres], max_iterations)
    return centres, moment_sums[:, 0].astype(np.int64)


def _require_non_empty(n_rows: int) -> None:
    if n_rows == 0:
        raise ValueError("There is no usable row to fit on.")


def _run_em(
    points: FeatureBlocks,
    initial_mixtures: Sequence[Mixture],
    settings: FitSettings,
    step_size: float = 1.0,
) -> list[MixtureFit]:
    """Run EM on each mixture until convergence or the iteration limit. Unconverged fits share each pass."""
    fits = [MixtureFit(initial, initial, -np.inf, 0, 0) for initial in initial_mixtures]
    active = list(range(len(fits)))
    for iteration in range(1, settings.max_iterations + 1):
        mixtures = [
            _extrapolate_parameters(fits[index], step_size, settings.regularisation)
            for index in active
        ]
        results = points.total([mixture.posterior_summary() for mixture in mixtures])
        for index, mixture, result in zip(active.copy(), mixtures, results):
            previous = fits[index]
            moment_sums = result[1:].reshape(len(mixture.weights), -1)
            n_rows = int(np.rint(moment_sums[:, 0].sum()))
            _require_non_empty(n_rows)
            updated = Mixture.from_moments(
                moment_sums, mixture.means, settings.regularisation
            )
            fits[index] = MixtureFit(
                mixture, updated, float(result[0] / n_rows), n_rows, iteration
            )
            if (
                abs(fits[index].mean_log_likelihood - previous.mean_log_likelihood)
                < settings.tolerance * step_size
            ):
                active.remove(index)
        if not active:
            break
    return fits


def _extrapolate_parameters(
    fit: MixtureFit, step_size: float, regularisation: float
) -> Mixture:
    """Scale the last EM step by ``step_size``, falling back to the plain update if the result is invalid."""
    param_pairs = zip(astuple(fit.mixture), astuple(fit.updated))
    candidate = Mixture(
        *(new + (step_size - 1) * (new - old) for old, new in param_pairs)
    )
    is_valid = (
        candidate.weights.min() > 0
        and np.linalg.eigvalsh(candidate.covariances).min() >= regularisation
    )
    return candidate if is_valid else fit.updated


def _run_lloyd(
    points: FeatureBlocks, centre_sets: Sequence[np.ndarray], max_iterations: int
) -> tuple[Sequence[np.ndarray], Sequence[np.ndarray]]:
    """Run Lloyd's algorithm on all centre sets in shared passes. Return the final centres and last moment sums."""
    for _ in range(max_iterations):
        totals = points.total(
            [partial(nearest_centre_sums, centres) for centres in centre_sets]
        )
        moment_sums = [
            total.reshape(len(centres), -1)
            for total, centres in zip(totals, centre_sets)
        ]
        updated_sets = [
            np.where(
                sums[:, :1] > 0,
                sums[:, 1 : 1 + points.n_features] / np.maximum(sums[:, :1], 1),
                centres,
            )
            for sums, centres in zip(moment_sums, centre_sets)
        ]
        if all(map(np.array_equal, updated_sets, centre_sets)):
            break
        centre_sets = updated_sets
    return centre_sets, moment_sums


def _initialize_mixtures(
    points: FeatureBlocks, component_counts: Sequence[int], settings: FitSettings
) -> list[Mixture]:
    """Return the highest-likelihood mixture from several k-means++ initialisations for each component count."""
    candidates, counts = _compute_seed_candidates(points, settings)
    centre_sets = [
        _spread_centres(
            candidates,
            counts,
            n_components,
            np.random.default_rng([settings.seed, n_components, run]),
        )
        for n_components in component_counts
        for run in range(settings.n_starts)
    ]
    clusterings = zip(*_run_lloyd(points, centre_sets, _KMEANS_ITERATIONS))
    mixtures = [
        Mixture.from_moments(sums, np.zeros_like(centres), settings.regularisation)
        for centres, sums in clusterings
    ]
    # Use a tighter tolerance: a run that stops on a likelihood plateau may be discarded despite having the best optimum.
    fits = _run_em(
        points,
        mixtures,
        replace(settings, tolerance=settings.tolerance / 10),
        _INIT_STEP_SIZE,
    )
    return [
        max(runs, key=lambda fit: fit.mean_log_likelihood).updated
        for runs in batched(fits, settings.n_starts)
    ]


def _compute_seed_candidates(
    points: FeatureBlocks, settings: FitSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return centroids and sizes of many small clusters covering the data, as in k-means|| (Bahmani et al., 2012)."""
    origin = np.zeros((1, points.n_features))
    _, (moment_sums,) = _run_lloyd(points, [origin], 1)
    _require_non_empty(int(moment_sums[0, 0]))
    global_gaussian = Mixture.from_moments(moment_sums, origin, settings.regularisation)
    mean = global_gaussian.means[0]
    std = np.sqrt(np.diag(global_gaussian.covariances[0]))
    random_centres = np.random.default_rng(settings.seed).normal(
        mean, std, (_N_SEED_CANDIDATES, points.n_features)
    )
    (candidates,), (moment_sums,) = _run_lloyd(points, [random_centres], 1)
    return candidates, moment_sums[:, 0]


def _spread_centres(
    candidates: np.ndarray, counts: np.ndarray, n_centres: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample centres with k-means++, weighting by row count and squared distance (Arthur and Vassilvitskii)."""
    centres = [rng.choice(candidates, p=counts / counts.sum())]
    while len(centres) < n_centres:
        weights = counts * np.min(
            [np.square(candidates - centre).sum(axis=1) for centre in centres], axis=0
        )
        centres.append(
            rng.choice(candidates, p=weights / weights.sum() if weights.any() else None)
        )
    return np.array(centres)


def _refit_if_worse(
    smaller_fit: MixtureFit,
    fit: MixtureFit,
    points: FeatureBlocks,
    settings: FitSettings,
) -> MixtureFit:
    """Refit from the smaller mixture if it has a higher likelihood, which means ``fit`` is in a local optimum."""
    if fit.mean_log_likelihood > smaller_fit.mean_log_likelihood - settings.tolerance:
        return fit
    initial = smaller_fit.mixture
    while len(initial.weights) < len(fit.mixture.weights):
        initial = _split_heaviest_component(initial)
    return max(
        fit,
        _run_em(points, [initial], settings)[0],
        key=lambda candidate: candidate.mean_log_likelihood,
    )


def _split_heaviest_component(mixture: Mixture) -> Mixture:
    """Split the highest-weight component into two of equal weight, offset slightly along its principal axis."""
    heaviest = int(mixture.weights.argmax())
    eigenvalues, eigenvectors = np.linalg.eigh(mixture.covariances[heaviest])
    offset = 0.1 * np.sqrt(eigenvalues[-1]) * eigenvectors[:, -1]
    split = mixture.take([*range(len(mixture.weights)), heaviest])
    split.weights[[heaviest, -1]] /= 2
    split.means[[heaviest, -1]] += [offset, -offset]
    return split
