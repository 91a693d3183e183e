"""Model immediate and queued top-ups as a two-component Gaussian mixture of log duration.

Expectation-maximisation (EM) can need millions of iterations when the components overlap, and each
is a full pass over the data. Iterations are therefore extrapolated with Aitken acceleration (Louis,
1982), and most run on a fine-grained histogram, whose size is bounded by the maximum duration
rather than by data volume. The final iterations run in Spark over all durations. Both phases stop
only when the parameters converge.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial
from types import SimpleNamespace
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.session import cached

MIN_LOG_SD = 0.01

# Valid timestamps are under 10,000 years apart (33.4 in log ms), so there are at most 17,100 bins.
_BINS_PER_UNIT = 512

_COARSE_TOLERANCE = 1e-11
_EXACT_TOLERANCE = 1e-8
_ACCELERATION_THRESHOLD = 1e-5

# Differences in mean log-likelihood below this are rounding error.
_LIKELIHOOD_TOLERANCE = 1e-14

# Step size for estimating the Jacobian, relative to each parameter's scale.
_FINITE_DIFFERENCE_STEP = 1e-5

_SCHEMA = (
    "component string, weight double, log_mean double, log_sd double, durations bigint"
)


class Component(NamedTuple):
    """A Gaussian component and its mixture weight."""

    weight: float
    mean: float
    sd: float


Mixture = tuple[Component, Component]
Values = TypeVar("Values", Column, np.ndarray)

EMStep = Callable[[Mixture], tuple[Mixture, float]]
"""One EM iteration: returns the updated mixture and the input mixture's mean log-likelihood."""

_NUMPY_OPS = SimpleNamespace(tanh=np.tanh, exp=np.exp, log=np.log, greatest=np.maximum)
_SPARK_OPS = SimpleNamespace(tanh=F.tanh, exp=F.exp, log=F.log, greatest=F.greatest)


def fit_duration_mixture(notices: DataFrame) -> DataFrame:
    """Fit ``fast`` and ``slow`` components to all positive durations, in log milliseconds.

    The components are initialised by splitting at the mean log duration. Returns no rows if there
    are fewer than two distinct durations.
    """
    spark = notices.sparkSession
    duration_counts = (
        notices.filter(F.col("duration_ms") > 0).groupBy("duration_ms").count()
    )
    x, n = F.col("x"), F.col("count")
    with cached(
        duration_counts.select(F.log("duration_ms").alias("x"), n)
    ) as log_durations:
        n_distinct, total, mean = log_durations.agg(
            F.count(x), F.sum(n), F.sum(n * x) / F.sum(n)
        ).first()
        if n_distinct < 2:
            return spark.createDataFrame([], _SCHEMA)
        mixture, _ = _fit_from_responsibilities(
            log_durations, (x > mean).cast("double"), F.lit(0.0), mean
        )
        approx_step = partial(_histogram_em_step, *_histogram(log_durations), mean)
        mixture = _run_em(mixture, approx_step, approx_step, _COARSE_TOLERANCE)
        exact_step = partial(_exact_step, log_durations, mean)
        mixture = _run_em(mixture, exact_step, approx_step, _EXACT_TOLERANCE)
    # Preserve the initial component order if the means differ only by rounding error.
    is_swapped = mixture[0].mean > mixture[1].mean + _COARSE_TOLERANCE
    fast, slow = reversed(mixture) if is_swapped else mixture
    return spark.createDataFrame(
        [("fast", *fast, total), ("slow", *slow, total)], _SCHEMA
    )


def _histogram(log_durations: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Summarise each bin as two weighted points.

    The points preserve the bin's mean and variance, so few exact iterations are needed afterwards.
    """
    x, n = F.col("x"), F.col("count")
    bins = log_durations.groupBy(F.floor(x * _BINS_PER_UNIT)).agg(
        F.sum(n), F.sum(n * x) / F.sum(n), F.sum(n * x * x) / F.sum(n)
    )
    _, counts, means, mean_squares = (column.to_numpy() for column in bins.toArrow())
    stddevs = np.sqrt(np.maximum(mean_squares - means**2, 0))
    return np.concatenate([means - stddevs, means + stddevs]), np.tile(counts / 2, 2)


def _run_em(
    mixture: Mixture, step: EMStep, approx_step: EMStep, tolerance: float
) -> Mixture:
    """Run EM to convergence, applying Aitken acceleration once the updates become small.

    An extrapolation approximates 2 ** ``doublings`` iterations by linearising the EM step. It grows
    only while the likelihood improves, so it follows the trajectory of unaccelerated EM.
    """
    doublings = 0
    while True:
        updated, log_likelihood = step(mixture)
        deltas = [np.subtract(updated, mixture).ravel()]
        if (max_delta := np.abs(deltas[0]).max()) <= tolerance:
            return updated
        if max_delta > _ACCELERATION_THRESHOLD:
            mixture = updated
            continue
        jacobian_power = _estimate_jacobian(mixture, approx_step)
        while (
            len(deltas) <= doublings + 1
            and tolerance < np.abs(jacobian_power).max() < 1 / tolerance
        ):
            deltas.append(deltas[-1] + jacobian_power @ deltas[-1])
            jacobian_power = jacobian_power @ jacobian_power
        candidates = [np.ravel(mixture) + delta for delta in deltas]
        mixture = updated
        for doublings in reversed(range(len(candidates))):
            if doublings and (
                accepted := _try_extrapolation(
                    candidates[doublings], step, log_likelihood
                )
            ):
                mixture = accepted
                break


def _estimate_jacobian(mixture: Mixture, step: EMStep) -> np.ndarray:
    """Estimate the Jacobian of an EM step using central differences."""
    scales = np.ravel(
        [(component.weight, component.sd, component.sd) for component in mixture]
    )

    def perturbed_step(delta: np.ndarray) -> np.ndarray:
        return np.ravel(step(_from_vector(np.ravel(mixture) + delta))[0])

    differences = [
        perturbed_step(delta) - perturbed_step(-delta)
        for delta in np.diag(_FINITE_DIFFERENCE_STEP * scales)
    ]
    return np.transpose(differences) / (2 * _FINITE_DIFFERENCE_STEP * scales)


def _try_extrapolation(
    candidate: np.ndarray, step: EMStep, log_likelihood: float
) -> Mixture | None:
    """Run two EM steps from ``candidate``. Return None if it is invalid or the likelihood drops."""
    mixture = _from_vector(candidate)
    if min(min(component.weight, component.sd) for component in mixture) <= 0:
        return None
    try:
        updated, new_log_likelihood = step(step(mixture)[0])
    except ZeroDivisionError:
        return None
    return (
        updated
        if new_log_likelihood >= log_likelihood - _LIKELIHOOD_TOLERANCE
        else None
    )


def _from_vector(parameters: np.ndarray) -> Mixture:
    return Component(*parameters[:3].tolist()), Component(*parameters[3:].tolist())


def _exact_step(
    log_durations: DataFrame, centre: float, mixture: Mixture
) -> tuple[Mixture, float]:
    return _fit_from_responsibilities(
        log_durations, *_expectation(F.col("x"), mixture, _SPARK_OPS), centre
    )


def _histogram_em_step(
    x: np.ndarray, n: np.ndarray, centre: float, mixture: Mixture
) -> tuple[Mixture, float]:
    responsibility, log_likelihood = _expectation(x, mixture, _NUMPY_OPS)
    sums = [float(term.sum()) for term in _moments(x, n, responsibility, centre)]
    return _from_moments(sums, centre), float(np.average(log_likelihood, weights=n))


def _fit_from_responsibilities(
    log_durations: DataFrame,
    responsibility: Column,
    log_likelihood: Column,
    centre: float,
) -> tuple[Mixture, float]:
    n = F.col("count")
    terms = _moments(F.col("x"), n, F.col("second"), centre)
    weighted = log_durations.withColumn("second", responsibility)
    *sums, mean_log_likelihood = weighted.agg(
        *map(F.sum, terms), F.sum(n * log_likelihood) / F.sum(n)
    ).first()
    return _from_moments(sums, centre), mean_log_likelihood


def _expectation(
    x: Values, mixture: Mixture, ops: SimpleNamespace
) -> tuple[Values, Values]:
    """Return each value's second-component responsibility and log-likelihood, avoiding overflow."""
    log_p1, log_p2 = (
        math.log(component.weight / component.sd)
        - ((x - component.mean) / component.sd) ** 2 / 2
        for component in mixture
    )
    max_log_p = ops.greatest(log_p1, log_p2)
    log_likelihood = max_log_p + ops.log(
        ops.exp(log_p1 - max_log_p) + ops.exp(log_p2 - max_log_p)
    )
    return (1 + ops.tanh((log_p2 - log_p1) / 2)) / 2, log_likelihood


def _moments(
    x: Values, n: Values, responsibility: Values, centre: float
) -> list[Values]:
    """Return each component's mass and first two moment terms, centred for numerical stability."""
    masses = (n * (1 - responsibility), n * responsibility)
    return [mass * (x - centre) ** power for mass in masses for power in range(3)]


def _from_moments(sums: Sequence[float], centre: float) -> Mixture:
    def fit_component(
        mass: float, weighted_sum: float, sum_squares: float
    ) -> Component:
        variance = max(sum_squares / mass - (weighted_sum / mass) ** 2, MIN_LOG_SD**2)
        return Component(
            mass / (sums[0] + sums[3]),
            centre + weighted_sum / mass,
            math.sqrt(variance),
        )

    return fit_component(*sums[:3]), fit_component(*sums[3:])
