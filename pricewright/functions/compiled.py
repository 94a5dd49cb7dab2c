"""Reuse of configuration-derived expressions.

Rule tables (ladders, goals, calendars, market formulas) compile to large ``Column`` trees, and
building a tree costs one call into the JVM per node. The trees depend only on the frozen run
configuration, so they are built once per configuration and Spark context and reused by every
plan of that run.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from typing import TypeVar

from pyspark import SparkContext

T = TypeVar("T")


def per_config(build: Callable[..., T]) -> Callable[..., T]:
    """Cache ``build(cfg, *args)`` per configuration object, arguments and active Spark context."""
    cache: dict[tuple, tuple[object, object, T]] = {}

    @wraps(build)
    def cached(cfg, *args):
        context = SparkContext._active_spark_context
        key = (id(cfg), args, id(context))
        hit = cache.get(key)
        if hit is None or hit[0] is not cfg or hit[1] is not context:
            hit = (cfg, context, build(cfg, *args))
            cache[key] = hit
        return hit[2]

    return cached
