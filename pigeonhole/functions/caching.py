"""Memoization of large column expressions."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import SparkSession

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize a function that builds column expressions from hashable arguments.

    Each expression node takes several JVM calls, adding up to a second for the largest expressions.
    No data is cached. The cache key includes the SparkContext because UDFs are bound to it.
    """

    @lru_cache(maxsize=32)
    def build_for_context(_context: SparkContext, *args: object) -> Built:
        return build(*args)

    @wraps(build)
    def wrapper(*args: object) -> Built:
        return build_for_context(SparkSession.active().sparkContext, *args)

    return wrapper
