"""Regression losses as aggregate expressions over the error (prediction minus label)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, sqrt, when

# Maps each accepted alias to its canonical loss name.
LOSS_ALIASES = {
    "mse": "mse",
    "huber": "huber",
    "smoothl1": "huber",
    "mae": "mae",
    "l1": "mae",
}


def normalize_loss_name(name: str | None) -> str:
    """Resolve a case-insensitive alias to its canonical loss name; None or empty means ``mse``."""
    alias = name.lower() if name else "mse"
    if alias not in LOSS_ALIASES:
        raise ValueError(
            f"Unknown loss {name!r}; choose from {', '.join(LOSS_ALIASES)}"
        )
    return LOSS_ALIASES[alias]


def mse(error: Column) -> Column:
    """Mean squared error."""
    return avg(error * error)


def rmse(error: Column) -> Column:
    """Root mean squared error."""
    return sqrt(mse(error))


def mae(error: Column) -> Column:
    """Mean absolute error."""
    return avg(F.abs(error))


def smooth_l1(error: Column) -> Column:
    """Mean Huber loss with threshold 1: quadratic for small errors and linear for large ones."""
    abs_error = F.abs(error)
    return avg(
        when(abs_error < 1, abs_error * abs_error / 2).otherwise(abs_error - 0.5)
    )
