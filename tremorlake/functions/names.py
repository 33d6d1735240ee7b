"""Helpers for escaping column names and avoiding name collisions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_temp_names(existing_names: Iterable[str], *names: str) -> list[str]:
    """Return temporary column names: `names` prefixed with enough underscores to avoid `existing_names`."""
    existing_names = {name.lower() for name in existing_names}
    prefix = "_"
    while any(f"{prefix}{name}".lower() in existing_names for name in names):
        prefix += "_"
    return [f"{prefix}{name}" for name in names]
