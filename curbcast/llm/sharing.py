"""Broadcast this package's objects to executors that do not have the package installed."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    """Wrapper that unpickles as the wrapped value. Spark broadcasts would otherwise pickle its classes by reference."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    return spark.sparkContext.broadcast(_PickleByValue(value))
