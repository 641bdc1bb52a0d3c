"""Minimum covariance determinant (MCD) estimation for many groups, using DataFrame operations.

Rousseeuw's MCD estimate is the mean and covariance of the fixed-size subset of a group's points
with the smallest covariance determinant, which makes it robust to outliers among the rest. It is
fitted with concentration steps (C-steps): select the points nearest to the current estimate and
refit on them. A C-step never increases the determinant. Here each step is one pre-aggregated pass
that sums the points' moments by distance bin; no group is ever sorted or collected in one place.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    pmod,
    posexplode,
    rint,
    struct,
    transform,
    when,
    xxhash64,
)

from pagelake.operators.groups import get_earliest_by, join_summary
from pagelake.storage.paths import ScratchDir, stage

SUPPORT_FRACTION = 0.6
# Broadcast the models if they contain at most this many values in total.
BROADCAST_NUMBERS = 2_000_000

_INLIER_FRACTION = 0.999
_CONVERGENCE_TOLERANCE = 0.02
_BINS_PER_UNIT = 32
# Inflate variances by this fraction so that the covariance of collinear points stays invertible.
_RIDGE = 0.001
# Initial estimates are centred at these quantiles of each dimension.
_START_QUANTILES = (0.3, 0.5)


def fit_mcd(
    points: DataFrame,
    min_stddevs: Sequence[float],
    support_fraction: float = SUPPORT_FRACTION,
) -> DataFrame:
    """Estimate each `cohort`'s `centre` and `precision` matrix from the points in array column `x`.

    `min_stddevs` gives the minimum standard deviation of each dimension. It only applies where the
    points vary less than that, e.g. when most are identical and the estimate would be singular.
    """
    return estimate_from_moments(
        compute_inlier_moments(points, min_stddevs, support_fraction),
        min_stddevs,
        ["cohort"],
    ).drop("log_det")


def compute_inlier_moments(
    points: DataFrame,
    min_stddevs: Sequence[float],
    support_fraction: float = SUPPORT_FRACTION,
) -> DataFrame:
    """Compute the count `n` and the other moments of each `cohort`'s inliers.

    Each initial estimate is refined until its determinant stops decreasing. `min_stddevs` bounds
    the determinant from below, guaranteeing convergence. The estimate with the smallest final
    determinant is used to select the inliers.
    """
    n_dims = len(min_stddevs)
    keys = ["cohort", "start"]
    has_improved = col("previous") - col("log_det") > _CONVERGENCE_TOLERANCE
    with ScratchDir(points.sparkSession, "mcd") as scratch:
        active_models, initial_metrics = scratch.stage_and_tally(
            _init_models(points, min_stddevs), n=count("*")
        )
        use_broadcast = initial_metrics["n"] * (n_dims + 2) ** 2 <= BROADCAST_NUMBERS
        converged = []
        while active_models is not None:
            support_moments = _compute_support_moments(
                _with_distances(points, active_models, n_dims, use_broadcast),
                n_dims,
                support_fraction,
            )
            moments = support_moments.withColumnRenamed("log_det", "previous")
            models = estimate_from_moments(
                moments, min_stddevs, [*keys, "previous"], support_fraction
            )
            models, metrics = scratch.stage_and_tally(
                models, n_improved=count_if(has_improved)
            )
            converged.append(models.filter(~has_improved))
            active_models = (
                models.filter(has_improved) if metrics["n_improved"] else None
            )
        best_models = get_earliest_by(
            reduce(DataFrame.union, converged), ["cohort"], ["log_det", "start"]
        )
        distances = _with_distances(
            points, scratch.stage(best_models), n_dims, use_broadcast
        )
        inliers = distances.filter(
            col("distance") <= chi_square_quantile(_INLIER_FRACTION, n_dims)
        )
        return stage(
            _aggregate_moments(inliers, n_dims).drop("start", "log_det"), "mcd"
        )


def mixture_moment_aggs(n_dims: int, weight: str) -> list[Column]:
    """Build aggregates for mixture moments, giving each row's points a total weight of `weight`."""
    return [
        expr(f"sum({weight} * {name} / n) AS {name}") for name in _moment_terms(n_dims)
    ]


def squared_mahalanobis(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of column `x` from `centre`, given `precision`."""
    terms = (
        f"{1 + (i != j)} * precision[{i}][{j}] * (x[{i}] - centre[{i}]) * (x[{j}] - centre[{j}])"
        for i, j in _upper_triangle_indices(n_dims)
    )
    return greatest(expr(" + ".join(terms)), lit(0.0))


def chi_square_cdf(limit: float, n_dims: int) -> float:
    """Return the chi-square CDF at `limit`, with `n_dims` degrees of freedom."""
    shape, half_limit = n_dims / 2, limit / 2
    term = total = math.exp(
        shape * math.log(half_limit) - half_limit - math.lgamma(shape + 1)
    )
    while term > total * 1e-17:
        shape += 1
        term *= half_limit / shape
        total += term
    return total


def chi_square_quantile(probability: float, n_dims: int) -> float:
    """Return the chi-square quantile at `probability`, with `n_dims` degrees of freedom."""
    low, high = 0.0, 200.0 + 4 * n_dims
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, n_dims) < probability else (low, mid)
        )
    return high


def _init_models(points: DataFrame, min_stddevs: Sequence[float]) -> DataFrame:
    """Initialize diagonal-covariance models at per-dimension quantiles estimated from histograms."""
    bin_width = lit(list(min_stddevs))[col("dim")] / 2
    values = points.select("cohort", posexplode("x").alias("dim", "value"))
    rounded = (rint(col("value") / bin_width) * bin_width).alias("value")
    counts = values.groupBy("cohort", "dim", rounded).count()
    dim_window = Window.partitionBy("cohort", "dim")
    cdf = F.sum("count").over(dim_window.orderBy("value")) / F.sum("count").over(
        dim_window
    )
    histograms = counts.repartition("cohort").withColumn("share", cdf)
    with_quantiles = histograms.withColumn(
        "start", explode(lit(list(_START_QUANTILES)))
    )
    dims = range(len(min_stddevs))
    centre = array(*[F.min(when(col("dim") == dim, col("value"))) for dim in dims])
    precision = array(
        *[lit([(i == j) / min_stddevs[i] ** 2 for j in dims]) for i in dims]
    )
    models = (
        with_quantiles.filter("share >= start")
        .groupBy("cohort", "start")
        .agg(centre.alias("centre"))
    )
    return models.withColumns({"precision": precision, "log_det": lit(math.inf)})


def _with_distances(
    points: DataFrame, models: DataFrame, n_dims: int, use_broadcast: bool
) -> DataFrame:
    """Compute each point's `distance` to its cohort's models, broadcasting or salting to avoid skew."""
    if use_broadcast:
        joined = points.join(broadcast(models), "cohort")
    else:
        n_salts = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salted_points = points.withColumn("salt", pmod(xxhash64("x"), lit(n_salts)))
        salted_models = (
            salted_points.select("cohort", "salt").distinct().join(models, "cohort")
        )
        joined = join_summary(salted_points, salted_models, ["cohort", "salt"])
    distance = squared_mahalanobis(n_dims).alias("distance")
    return joined.select("cohort", "start", "log_det", "x", distance)


def _aggregate_moments(
    distances: DataFrame, n_dims: int, *extra_keys: Column
) -> DataFrame:
    sums = [
        expr(f"sum({value}) AS {name}") for name, value in _moment_terms(n_dims).items()
    ]
    return distances.groupBy("cohort", "start", "log_det", *extra_keys).agg(*sums)


def _compute_support_moments(
    distances: DataFrame, n_dims: int, support_fraction: float
) -> DataFrame:
    """Compute the moments of the nearest `support_fraction` of points, prorating the boundary bin."""
    bins = _aggregate_moments(
        distances, n_dims, floor(log1p("distance") * _BINS_PER_UNIT).alias("bin")
    )
    model_window = Window.partitionBy("cohort", "start")
    n_preceding = F.sum("n").over(model_window.orderBy("bin")) - col("n")
    bin_weight = (F.sum("n").over(model_window) * support_fraction - n_preceding) / col(
        "n"
    )
    support_bins = bins.withColumn("part", least(bin_weight, lit(1.0))).filter(
        "part > 0"
    )
    sums = [expr(f"sum(part * {name}) AS {name}") for name in _moment_terms(n_dims)]
    return support_bins.groupBy("cohort", "start", "log_det").agg(*sums)


def estimate_from_moments(
    moments: DataFrame,
    min_stddevs: Sequence[float],
    keep_cols: Sequence[str],
    fraction: float = _INLIER_FRACTION,
) -> DataFrame:
    """Return `keep_cols` with the `centre`, `precision` and `log_det` estimated from `moments`.

    The moments cover only the central `fraction` of the points, so the covariance is scaled by a
    consistency factor to correct for the truncated tails.
    """
    n_dims = len(min_stddevs)
    dims = range(len(min_stddevs))
    correction = fraction / chi_square_cdf(
        chi_square_quantile(fraction, n_dims), n_dims + 2
    )

    def covariance_sql(i: int, j: int) -> str:
        scatter = f"s_{min(i, j)}_{max(i, j)} / n - s_{i} * s_{j} / n / n"
        regularized = f"greatest({correction * (1 + _RIDGE)}D * ({scatter}), {min_stddevs[i] ** 2}D)"
        return regularized if i == j else f"{correction}D * ({scatter})"

    matrix = array(
        *[expr(f"array({', '.join(covariance_sql(i, j) for j in dims)})") for i in dims]
    )
    centre = expr(f"array({', '.join(f's_{i} / n' for i in dims)}) AS centre")
    inverted = moments.select(
        *keep_cols, centre, _invert_matrix(matrix, n_dims).alias("inverse")
    )
    return inverted.select(*keep_cols, "centre", "inverse.*")


def _invert_matrix(matrix: Column, n_dims: int) -> Column:
    """Compute a positive definite matrix's inverse and `log_det` by Gauss-Jordan elimination."""

    def eliminate(acc: Column, k: Column) -> Column:
        rows = acc["precision"]
        pivot = rows[k][k]

        def update_row(row: Column, i: Column) -> Column:
            return transform(
                row,
                lambda cell, j: when((i == k) & (j == k), 1 / pivot)
                .when(i == k, cell / pivot)
                .when(j == k, -cell / pivot)
                .otherwise(cell - row[k] * rows[k][j] / pivot),
            )

        log_det = acc["log_det"] + log(pivot)
        return struct(
            transform(rows, update_row).alias("precision"), log_det.alias("log_det")
        )

    initial = struct(matrix.alias("precision"), lit(0.0).alias("log_det"))
    return aggregate(lit(list(range(n_dims))), initial, eliminate)


def _moment_terms(n_dims: int) -> dict[str, str]:
    return {
        "n": "1D",
        **{f"s_{i}": f"x[{i}]" for i in range(n_dims)},
        **{
            f"s_{i}_{j}": f"x[{i}] * x[{j}]" for i, j in _upper_triangle_indices(n_dims)
        },
    }


def _upper_triangle_indices(n_dims: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(n_dims), 2))
