"""Plan lookup by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moodwire.plans import (
    cleaning,
    evaluation,
    features,
    intake,
    live,
    reports,
    scoring,
    storage,
    training,
)

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in (
            intake,
            cleaning,
            features,
            training,
            evaluation,
            scoring,
            live,
            storage,
            reports,
        )
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }
