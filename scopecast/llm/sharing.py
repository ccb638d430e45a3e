"""Broadcast a model to the executors once instead of sending it with every task."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size. Workers reuse it, along with any state it caches, across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Unpickles as the wrapped object. Plain broadcasts pickle classes by reference, which executors may fail to import."""

    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)
