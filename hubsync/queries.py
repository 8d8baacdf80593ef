"""All ready-made queries by name. Each takes a session and an export folder."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = (
    "plans.extract",
    "plans.hub",
    "plans.sync",
    "plans.reporting",
    "plans.transfer",
    "plans.nightly",
    "plans.audits",
    "plans.analytics",
    "plans.models",
    "streaming",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of every package's ``queries`` module."""
    modules = (import_module(f"hubsync.{package}.queries") for package in _PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
