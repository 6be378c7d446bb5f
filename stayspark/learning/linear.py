"""Least squares for any number of features, by conjugate gradients (Hestenes and Stiefel, 1952)."""

import logging
from collections.abc import Callable
from functools import partial

import numpy as np

from stayspark.learning.full_batch import SHARD_ROWS
from stayspark.learning.model import Model
from stayspark.learning.network import BLOCK_ROWS, Network, Vectors
from stayspark.learning.packing import RowUnpacker
from stayspark.learning.shards import Shard, Shards, Totals
from stayspark.operators.datasets import Dataset

logger = logging.getLogger(__name__)

# Maps input vectors and their labels to the terms of a weighted sum: vectors and per-row factors.
TermsFn = Callable[[Vectors, np.ndarray], tuple[Vectors, np.ndarray]]


def fit_least_squares(dataset: Dataset, name: str, tolerance: float = 1e-7) -> Model:
    """Fit a linear model (a network without hidden layers) to the training rows by least squares.

    The solver is matrix-free: each iteration is one pass over cached shards that returns one value
    per feature. It stops once the gradient norm falls to ``tolerance`` times its initial value.
    One-hot features are collinear, so the solution is not unique. The solver converges to the
    minimum-norm standardized weights, so an unseen category is scored like a typical one.
    """
    # Center on the fill values, which are typical, to keep the sums of squares numerically stable.
    origin = np.array([model_input.fill_value or 0.0 for model_input in dataset.inputs])
    with Shards(dataset, SHARD_ROWS, element_type="double") as shards:
        if not shards.n_train:
            raise ValueError("There are no training rows")
        sum_shard = partial(_compute_shard_sums, shards.packing.unpacker(), origin)

        def compute_means(terms: TermsFn) -> tuple[np.ndarray, float]:
            totals = shards.total(partial(sum_shard, terms))
            return (
                totals["products"] / shards.n_train,
                totals["factors"] / shards.n_train,
            )

        mean_x, _ = compute_means(lambda x, y: (x, np.ones_like(y)))
        mean_x_sq, _ = compute_means(
            lambda x, y: (x._replace(values=x.values**2), np.ones_like(y))
        )
        mean_xy, mean_y = compute_means(lambda x, y: (x, y))
        scale = np.sqrt(np.where(mean_x_sq > mean_x**2, mean_x_sq - mean_x**2, 1.0))

        def correlation_matvec(direction: np.ndarray) -> np.ndarray:
            trial_weights = direction[None] / scale
            products, mean_output = compute_means(
                lambda x, y: (x, x.weighted(trial_weights)[0])
            )
            return (products - mean_x * mean_output) / scale

        weights = (
            _solve_linear_system(
                correlation_matvec, (mean_xy - mean_x * mean_y) / scale, tolerance
            )
            / scale
        )
    bias = mean_y - weights @ (mean_x + origin)
    network = Network((len(weights), 1), np.append(weights, bias))
    return Model(name, dataset.name, dataset.inputs, network)


def _solve_linear_system(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, tolerance: float
) -> np.ndarray:
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    # Exact arithmetic needs at most one iteration per feature; rounding errors may require more.
    for _ in range(10 * len(rhs)):
        residual_norm_sq = residual @ residual
        if not residual_norm_sq > tolerance**2 * (rhs @ rhs):
            return solution
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    logger.warning(
        "The linear fit ends short of its tolerance; some features may be nearly equal"
    )
    return solution


def _compute_shard_sums(
    unpack: RowUnpacker, origin: np.ndarray, terms: TermsFn, shard: Shard
) -> Totals:
    products = np.zeros(len(origin))
    block_products = np.empty((1, len(origin)))
    factor_sum = 0.0
    for start in range(0, len(shard.train.labels), BLOCK_ROWS):
        packed, labels = (values[start : start + BLOCK_ROWS] for values in shard.train)
        features = unpack(packed)
        if not np.isfinite(features.values).all():
            raise ValueError("A feature is infinite, so no weights fit")
        centered = features._replace(values=features.values - origin[features.places])
        vectors, factors = terms(centered, labels)
        vectors.weight_slopes(factors[None], out=block_products)
        products = products + block_products[0]
        factor_sum = factor_sum + factors.sum()
    return {"products": products, "factors": np.array(factor_sum)}
