"""Simulate executor loss in a local session by dropping shuffle output and cached blocks."""

import pytest

_ACTIONS = ("checkpoint", "collect", "count", "toArrow")


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks. Files in shared storage are unaffected."""
    env = spark._jvm.org.apache.spark.SparkEnv.get()
    env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        env.blockManager().master().removeRdd(rdd_id, True)


def collect_with_executor_loss(spark, job):
    """Collect ``job()``, simulating executor loss after each action and the final shuffle."""

    def with_executor_loss(action):
        def wrapper(*args, **kwargs):
            result = action(*args, **kwargs)
            simulate_executor_loss(spark)
            return result

        return wrapper

    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        for name in _ACTIONS:
            patch.setattr(df_class, name, with_executor_loss(getattr(df_class, name)))
        return job().checkpoint(eager=False).collect()
