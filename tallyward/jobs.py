"""Job discovery. A job is a public function in a job module that takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module
from typing import get_type_hints

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_MODULES = (
    "plans.reconciliation",
    "plans.sellers",
    "plans.payments",
    "plans.orphans",
    "plans.tax",
    "plans.audit",
    "plans.items",
    "plans.quality",
    "plans.parties",
    "plans.warehouse",
    "plans.alerts",
    "plans.alert_extraction",
    "plans.dashboard",
    "plans.catalog",
    "plans.predictions",
    "streaming.alerts",
    "streaming.billing",
    "streaming.orders",
)


def discover_jobs(module_names: Sequence[str] = JOB_MODULES) -> dict[str, Job]:
    modules = [import_module(f"{__package__}.{name}") for name in module_names]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }


def _is_job(function: Callable) -> bool:
    return (
        not function.__name__.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and get_type_hints(function)["return"] is DataFrame
    )
