"""Brute-force reference implementations, over rows as dicts, for logic with no reference SQL."""

import math
import statistics
from collections import defaultdict

import numpy as np

from tests.support import collect_records, run_reference_query, read_arrow_table

SITE_NUMERIC_COLUMNS = [
    "age",
    "acuity",
    "weight_kg",
    "ventilated",
    "urine_litres",
    "peak_lactate",
]
SITE_NUMERIC_COLUMNS += ["prior_stays"]
SITE_CATEGORICAL_COLUMNS = ["care_unit", "referral", "hospital"]

ELEMENTWISE_LOSSES = {
    "mse": lambda error: error**2,
    "mae": np.abs,
    "huber": lambda error: np.where(
        np.abs(error) < 1, error**2 / 2, np.abs(error) - 0.5
    ),
}


def present(value) -> bool:
    return value is not None and not math.isnan(value)


def category(value: str | None) -> str:
    return "Unknown" if value is None else value


def load_valid_site_rows(tables_dir) -> list[dict]:
    return collect_records(run_reference_query(tables_dir, "usable_saved_rows"))


def usable_stays(tables_dir) -> list[dict]:
    return collect_records(run_reference_query(tables_dir, "usable_stays"))


def get_labels(rows: list[dict]) -> np.ndarray:
    return np.array([row["los_hours"] for row in rows])


def group_rows(rows: list[dict], key_fn) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    return groups


def saved_model(tables_dir, name: str) -> dict:
    models = collect_records(read_arrow_table(tables_dir, "saved_models"))
    return next(model for model in models if model["model_name"] == name)


def fit_input_encoding(
    rows: list[dict], numeric_cols: list[str], categorical_cols: list[str]
) -> list[dict]:
    medians = [
        statistics.median(filter(present, (row[name] for row in rows)))
        for name in numeric_cols
    ]
    entries = [
        (name, None, median) for name, median in zip(numeric_cols, medians, strict=True)
    ]
    for name in categorical_cols:
        entries += [
            (name, level, None)
            for level in sorted({category(row[name]) for row in rows})
        ]
    return [
        {"source_column": c, "category": level, "fill_value": fill}
        for c, level, fill in entries
    ]


def vectors(rows: list[dict], inputs: list[dict]) -> np.ndarray:
    def encode_feature(row: dict, spec: dict) -> float:
        value = row[spec["source_column"]]
        if spec["category"] is not None:
            return category(value) == spec["category"]
        return value if present(value) else spec["fill_value"]

    return np.array(
        [[encode_feature(row, spec) for spec in inputs] for row in rows], np.float64
    )


def get_layer_parameters(model: dict) -> list[np.ndarray]:
    """Return one weight matrix per layer, with a row per unit and the bias in the last column."""
    return [
        np.column_stack([layer["weights"], layer["bias"]]) for layer in model["layers"]
    ]


def forward(parameters: list[np.ndarray], features: np.ndarray) -> np.ndarray:
    for layer in parameters:
        outputs = features @ layer[:, :-1].T + layer[:, -1]
        features = np.maximum(outputs, 0)
    return outputs[:, 0]


def predict_rows(model: dict, rows: list[dict]) -> np.ndarray:
    return forward(get_layer_parameters(model), vectors(rows, model["inputs"]))


def compute_mae_and_rmse(model: dict, rows: list[dict]) -> tuple[float, float]:
    errors = predict_rows(model, rows) - get_labels(rows)
    return np.abs(errors).mean(), math.sqrt(np.square(errors).mean())


def compute_numeric_gradient(
    parameters, features, labels, loss: str
) -> list[np.ndarray]:
    """Estimate the gradient of the mean loss for each parameter using central differences."""
    eps = 1e-7
    gradients = [np.zeros_like(layer) for layer in parameters]
    for layer, gradient in zip(parameters, gradients, strict=True):
        for index, value in np.ndenumerate(layer):
            losses = []
            for perturbed in (value + eps, value - eps, value):
                layer[index] = perturbed
                losses.append(
                    ELEMENTWISE_LOSSES[loss](forward(parameters, features) - labels)
                )
            gradient[index] = np.mean(losses[0] - losses[1]) / (2 * eps)
    return gradients


def adamw_step(
    weights, gradient, moments: list, step: int, lr: float, weight_decay: float
) -> None:
    """Apply the published AdamW update in place; ``step`` is 1-based."""
    moments[0] = 0.9 * moments[0] + 0.1 * gradient
    moments[1] = 0.999 * moments[1] + 0.001 * gradient**2
    m_hat = moments[0] / (1 - 0.9**step)
    v_hat = moments[1] / (1 - 0.999**step)
    weights *= 1 - lr * weight_decay
    weights -= lr * m_hat / (np.sqrt(v_hat) + 1e-8)
