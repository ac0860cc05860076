"""Registry of all reports, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rowsieve.plans import (
    catalog_checks,
    deliveries,
    key_checks,
    lifecycle,
    nested_checks,
    profiles,
    raw_files,
    row_checks,
    schema_checks,
    streams,
    warehouse,
)

_MODULES = (
    row_checks,
    nested_checks,
    key_checks,
    schema_checks,
    raw_files,
    catalog_checks,
    deliveries,
    profiles,
    lifecycle,
    streams,
    warehouse,
)

# Every public function defined in these modules is registered as a report.
REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
