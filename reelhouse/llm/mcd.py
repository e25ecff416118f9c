"""Minimum covariance determinant (MCD) estimation for many strata at once, without sampling.

The estimate is the mean and covariance of the `support` fraction of a stratum whose covariance has
the smallest determinant. It is found by concentration steps (Rousseeuw and Van Driessen, 1999):
keep the rows closest to the current estimate, then re-estimate. Each step is one aggregation. Rows
are pre-aggregated map-side by stratum and narrow distance bin (`ring`), so a stratum of any size is
shuffled as a few hundred sums, and the estimates stay in a DataFrame for any number of strata.
"""

import math
from collections.abc import Iterator, Mapping
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import map_batches
from reelhouse.operators.columns import unpivot_columns
from reelhouse.operators.joins import join_key_aggregates
from reelhouse.operators.materialize import IterationCheckpointer
from reelhouse.operators.ranking import cumulative_histogram, exact_quantiles

_BINS_PER_FLOOR = 4
_RINGS_PER_DOUBLING = 16
_ESTIMATE_SCHEMA = "stratum string, center array<double>, whitening array<double>, log_determinant double"


def fit_mcd(
    df: DataFrame,
    floors: Mapping[str, float],
    support: float = 0.75,
    tolerance: float = 0.02,
    max_steps: int = 20,
) -> DataFrame:
    """Estimate a `center` and a `whitening` matrix for distances in each `stratum`.

    `df` should already be materialized. `floors` maps each feature column to a standard deviation
    whose square is added to the covariance diagonal. This keeps the estimate non-singular when most
    rows share a feature value or are duplicates. Iteration starts from the medians and stops when
    no log determinant decreases by more than `tolerance`, or after `max_steps`.
    """
    if not 0.5 <= support < 1:
        raise ValueError("The support must be at least one half, and less than 1.")
    features = list(floors)
    checkpointer = IterationCheckpointer()
    estimates = checkpointer.store(_start(df, floors))
    pairs = zip(*np.triu_indices(len(features)))
    moments = ["1D", *features, *(f"{features[i]} * {features[j]}" for i, j in pairs)]
    sums = F.expr(f"array({', '.join(f'sum({moment})' for moment in moments)})")
    distance_bin = F.floor(F.log2(1 + squared_distance(features)) * _RINGS_PER_DOUBLING)
    update_estimates = partial(
        _concentration_step, np.array([*floors.values()]), support
    )
    for _ in range(max_steps):
        binned_moments = (
            join_key_aggregates(df, estimates, "stratum")
            .groupBy("stratum", "log_determinant", distance_bin.alias("ring"))
            .agg(sums.alias("sums"))
            .groupBy("stratum", "log_determinant")
            .agg(
                F.sort_array(F.collect_list(F.struct("ring", "sums")))["sums"].alias(
                    "rings"
                )
            )
        )
        estimates, max_gain = checkpointer.store_measuring(
            map_batches(
                binned_moments, update_estimates, f"{_ESTIMATE_SCHEMA}, gain double"
            ),
            F.max("gain"),
        )
        if max_gain is None or max_gain <= tolerance:
            break
    return estimates.drop("gain")


def squared_distance(features: list[str]) -> Column:
    """Return the squared Mahalanobis distance for rows joined with their stratum's estimate."""
    num_features = len(features)
    whitened = (
        " + ".join(
            f"whitening[{i * num_features + j}] * ({features[j]} - center[{j}])"
            for j in range(i + 1)
        )
        for i in range(num_features)
    )
    return F.expr(" + ".join(f"pow({coordinate}, 2)" for coordinate in whitened))


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    powers = (shape + k for k in range(int(half_value) + 200))
    return sum(
        math.exp(p * math.log(half_value) - half_value - math.lgamma(p + 1))
        for p in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert `chi_square_cdf` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-6:
        middle = (low + high) / 2
        too_low = chi_square_cdf(middle, dof) < probability
        low, high = (middle, high) if too_low else (low, middle)
    return high


def _start(df: DataFrame, floors: Mapping[str, float]) -> DataFrame:
    """Compute initial estimates from the median and interquartile range (1.349 standard deviations).

    Quartiles come from histograms, so a large stratum's bins are distributed across many tasks.
    """
    bin_widths = {name: floor / _BINS_PER_FLOOR for name, floor in floors.items()}
    binned = df.withColumns(
        {
            name: F.rint(F.col(name) / width) * width
            for name, width in bin_widths.items()
        }
    )
    keys = ["stratum", "column_name"]
    probabilities = {f"q{n}": Fraction(n, 4) for n in (1, 2, 3)}
    quartiles = (
        cumulative_histogram(
            unpivot_columns(binned, floors, ["stratum"]), keys, "value"
        )
        .groupBy(*keys)
        .agg(*exact_quantiles("value", probabilities))
        .groupBy("stratum")
        .pivot("column_name", list(floors))
        .agg(F.first(F.array(*probabilities)))
    )
    whitening_exprs = (
        (
            f"1 / hypot(({row}[2] - {row}[0]) / 1.349, {floors[row]}D)"
            if row == column
            else "0D"
        )
        for row in floors
        for column in floors
    )
    return quartiles.selectExpr(
        "stratum",
        f"array({', '.join(f'{name}[1]' for name in floors)}) AS center",
        f"array({', '.join(whitening_exprs)}) AS whitening",
        "double('inf') AS log_determinant",
    )


def _concentration_step(
    floors: np.ndarray, support: float, batch: pa.RecordBatch
) -> Iterator[dict]:
    """Re-estimate from the closest distance bins, giving the boundary bin a fractional weight."""
    num_features = len(floors)
    # Truncating a normal distribution to its central part shrinks its covariance by this factor.
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, num_features), num_features + 2
    )
    centers, whitenings, log_determinants = [], [], []
    for stratum_bins in batch["rings"]:
        moment_sums = (
            stratum_bins.values.flatten().to_numpy().reshape(len(stratum_bins), -1)
        )
        counts = moment_sums[:, 0]
        support_size = support * counts.sum()
        means = (
            np.clip((support_size - np.cumsum(counts) + counts) / counts, 0, 1)
            @ moment_sums
            / support_size
        )
        center = means[1 : 1 + num_features]
        second_moments = np.zeros((num_features, num_features))
        second_moments[np.triu_indices(num_features)] = means[1 + num_features :]
        covariance = (
            second_moments + np.triu(second_moments, 1).T - np.outer(center, center)
        )
        cholesky_factor = np.linalg.cholesky(
            consistency_factor * covariance + np.diag(floors**2)
        )
        centers.append(center)
        whitenings.append(np.linalg.inv(cholesky_factor).ravel())
        log_determinants.append(2 * np.log(cholesky_factor.diagonal()).sum())
    yield {
        "stratum": batch["stratum"],
        "center": centers,
        "whitening": whitenings,
        "log_determinant": log_determinants,
        "gain": batch["log_determinant"].to_numpy() - log_determinants,
    }
