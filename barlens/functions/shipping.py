"""Shipping Python task code to executors."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Serialise the functions of ``module_name`` by value when Spark sends them to Python workers.

    Arrow-batched functions (``applyInPandas``) then run on executors that do not have this
    package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
