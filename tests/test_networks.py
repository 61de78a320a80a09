"""Tests for neural networks: gradients, holdout accuracy, reproducibility and restarts."""

from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest
from wattahead.domain import NETWORK_INPUTS
from wattahead.models.designs import StepDecay
from wattahead.plans.runs import Run


@pytest.fixture(scope="module")
def odd_inputs(spark, odd_dir):
    return Run(spark, odd_dir, horizons=(3,)).timeline.select(NETWORK_INPUTS)


def count_dense_params(*layer_sizes: int, width: int = 1) -> int:
    """Count the weights and biases in consecutive layers of the given sizes."""
    return sum((width * fan_in + 1) * units for fan_in, units in pairwise(layer_sizes))


def test_step_decay_halves_learning_rate_every_fifteen_epochs():
    rates = [StepDecay().rate(0.1, epoch) for epoch in (0, 13, 14, 28, 29, 44)]
    assert rates == [0.1, 0.1, 0.05, 0.05, 0.025, 0.0125]
