"""Estimate the common market factor as the first principal component of returns."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.aliases import alias_columns
from tickloom.operators.joins import broadcast_if_small, estimate_size_in_bytes
from tickloom.operators.returns import compute_return_norms
from tickloom.sources.scratch import materialize_with_metrics

# Convergence threshold for the eigenvector's residual norm, relative to the eigenvalue.
TOLERANCE = 2e-3

# Estimated size of one factor row, which holds a minute and its factor value.
_FACTOR_ROW_BYTES = 32


def compute_factor_loadings(
    returns: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute each symbol's loading on the first principal component of the L2-normalized return vectors.

    The loadings are the leading eigenvector of the symbols' cosine similarity matrix, which is never materialized.
    Lanczos iteration only needs matrix-vector products, each one aggregation by minute and one by symbol. The
    vectors stay in a DataFrame with one row per symbol, and each iteration returns only three scalars to the driver.
    """
    returns, return_metrics = materialize_with_metrics(
        returns, minutes=F.expr("max(minute) - min(minute) + 1")
    )
    # Stocks are usually positively correlated, so start from equal weights. Jitter covers the case where they are not.
    initial_vectors = compute_return_norms(returns).selectExpr(
        "*",
        "CAST(array() AS ARRAY<DOUBLE>) AS basis",
        "1 + xxhash64(symbol) / pow(2, 64) AS image",
    )
    vectors, initial_metrics = materialize_with_metrics(
        initial_vectors,
        symbols=F.count("*"),
        squares=F.expr("sum(image * image)"),
        size=estimate_size_in_bytes(initial_vectors.select("symbol", "image").schema),
    )
    if not initial_metrics["symbols"]:
        return vectors.selectExpr(
            "symbol", "return_count", "0D AS loading", "0D AS explained_share"
        )

    # Projected onto the orthonormal ``basis``, the similarity matrix is tridiagonal. Each iteration adds one row.
    diagonal, off_diagonal, basis_sums = [], [], []
    next_vector_expr = f"image / {math.sqrt(initial_metrics['squares'])!r}D"
    while True:
        extended_basis = vectors.selectExpr(
            "symbol",
            "return_count",
            "length",
            f"{next_vector_expr} AS weight",
            f"array_append(basis, {next_vector_expr}) AS basis",
        )
        products = _multiply_by_cosine_matrix(
            returns,
            extended_basis,
            initial_metrics["size"],
            return_metrics["minutes"] * _FACTOR_ROW_BYTES,
        )
        vectors, step_metrics = materialize_with_metrics(
            extended_basis.join(products, "symbol").selectExpr(
                "*", "product / length AS image"
            ),
            along=F.expr("sum(weight * image)"),
            squares=F.expr("sum(image * image)"),
            total=F.sum("weight"),
        )
        diagonal.append(step_metrics["along"])
        basis_sums.append(step_metrics["total"])
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.diag(diagonal) + np.diag(off_diagonal, -1)
        )
        # The component of ``image`` orthogonal to the basis gives the next Lanczos vector; its norm is beta.
        prev_beta = off_diagonal[-1] if off_diagonal else 0.0
        beta = math.sqrt(
            max(
                step_metrics["squares"] - step_metrics["along"] ** 2 - prev_beta**2, 0.0
            )
        )
        if beta * abs(eigenvectors[-1, -1]) <= tolerance * eigenvalues[-1]:
            break
        prev_term_expr = (
            f"{prev_beta!r}D * element_at(basis, -2)" if off_diagonal else "0"
        )
        next_vector_expr = f"(image - {step_metrics['along']!r}D * weight - {prev_term_expr}) / {beta!r}D"
        off_diagonal.append(beta)

    # The loadings are the leading Ritz vector, with its sign chosen so that they have a non-negative sum.
    coefficients = eigenvectors[:, -1] * math.copysign(
        1.0, eigenvectors[:, -1] @ basis_sums
    )
    return vectors.selectExpr(
        "symbol",
        "return_count",
        " + ".join(
            f"{coefficient!r}D * basis[{index}]"
            for index, coefficient in enumerate(coefficients.tolist())
        )
        + " AS loading",
        f"{float(eigenvalues[-1]) / initial_metrics['symbols']!r}D AS explained_share",
    )


def _multiply_by_cosine_matrix(
    returns: DataFrame, weights: DataFrame, weights_bytes: int, factor_bytes: int
) -> DataFrame:
    """Compute the dot ``product`` of each symbol's returns with the weighted sum of all L2-normalized return vectors.

    The returns are not shuffled as long as the weight and factor vectors are both small enough to broadcast.
    """
    scales = broadcast_if_small(
        weights.selectExpr("symbol", "weight / length AS scale"), weights_bytes
    )
    factor = (
        returns.join(scales, "symbol")
        .groupBy("minute")
        .agg(*alias_columns(factor="sum(log_return * scale)"))
    )
    return (
        returns.join(broadcast_if_small(factor, factor_bytes), "minute")
        .groupBy("symbol")
        .agg(*alias_columns(product="sum(log_return * factor)"))
    )
