"""Tests that results are unchanged when all executor state is lost in the middle of a job."""

import numpy as np
import pytest
from riskqueue.plans.inputs import load_training_data
from riskqueue.training.blocks import CachedBlocks
from riskqueue.training.search import DEFAULT_PARAMS, fit_family


@pytest.fixture
def lose_executors_after(spark, monkeypatch, many_tasks):
    """Return a helper that patches a function to drop all shuffle files and cached blocks after each call."""
    spark_env = spark._jsc.sc().env()

    def inject_executor_loss(target: object, name: str) -> None:
        original = getattr(target, name)

        def wrapper(*args, **kwargs):
            result = original(*args, **kwargs)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark._jsc.getPersistentRDDs()):
                spark_env.blockManager().removeRdd(rdd_id)
            return result

        monkeypatch.setattr(target, name, wrapper)

    return inject_executor_loss


@pytest.mark.parametrize("family", ["logistic", "network"])
def test_trained_model_unchanged_after_executor_loss(
    spark, tiny_dir, lose_executors_after, family
):
    train = load_training_data(spark, tiny_dir).train
    (expected,) = fit_family(train, family, [DEFAULT_PARAMS[family]])
    lose_executors_after(CachedBlocks, "total")
    (actual,) = fit_family(train, family, [DEFAULT_PARAMS[family]])
    np.testing.assert_array_equal(actual.layers[0].weights, expected.layers[0].weights)
