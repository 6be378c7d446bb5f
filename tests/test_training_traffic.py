"""Tests for the shuffle volume and task count of training passes."""

from dataclasses import replace

import numpy as np
import pytest
from stayspark.learning.packing import PackedRowLayout
from stayspark.operators.datasets import build_dataset
from stayspark.operators.vectors import ModelInput
from stayspark.plans import training


@pytest.fixture(scope="module")
def dataset(spark):
    df = spark.range(90).selectExpr("id", "id % 7 AS age", "1 + id / 3 AS los_hours")
    return build_dataset(df, "id")


@pytest.mark.parametrize(
    ("n_rows", "size"), [(0, 64), (1100, 3), (1100, 64), (1100, 700)]
)
def test_bulk_unpacking_matches_per_batch_unpacking(n_rows, size):
    ward_inputs = [ModelInput("ward", f"ward {i}", None) for i in range(200)]
    unpacker = PackedRowLayout(
        [*ward_inputs, ModelInput("falls", None, 0.0)]
    ).unpacker()
    rng = np.random.default_rng(0)
    packed = np.float32([rng.poisson(0.02, n_rows), rng.integers(0, 201, n_rows)]).T
    expected_batches = [
        unpacker(packed[start : start + size]) for start in range(0, n_rows, size)
    ]
    for actual, expected in zip(
        unpacker.batches(packed, size), expected_batches, strict=True
    ):
        assert all(map(np.array_equal, actual, expected))
