"""Fault injection helpers that simulate job step failures and executor loss."""

import itertools
from unittest import mock


class SimulatedKill(BaseException):
    """A simulated process kill. It bypasses ``except Exception``, so nothing is logged."""


def inject_fault(
    target_class: type, method_name: str, error: BaseException, after: int = 0
):
    """Return a patch that makes a method raise ``error`` once it has succeeded ``after`` times."""
    original = getattr(target_class, method_name)
    call_counter = itertools.count()

    def call_or_raise(*args, **kwargs):
        if next(call_counter) >= after:
            raise error
        return original(*args, **kwargs)

    return mock.patch.object(target_class, method_name, call_or_raise)


def lose_executor_data(spark) -> None:
    """Simulate executor loss by discarding all shuffle output and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)
