"""Helpers for the few steps that run Python inside Spark tasks."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
