"""Catalogue of runnable jobs by name, for the command line."""

from __future__ import annotations

import inspect

from pyspark.sql import DataFrame

from auditlake.plans import (
    accounts,
    analytics,
    cleaning,
    cycle,
    dashboards,
    dimensions,
    loading,
    quality,
    reload,
    reports,
    schemas,
    trends,
)

_MODULES = (dimensions, quality, reports, cleaning, accounts, schemas, reload, loading, dashboards, cycle, analytics, trends)


def available_jobs() -> dict:
    """Public ``(spark, source_dir)`` jobs of the plan modules, by function name."""
    jobs = {}
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (
                inspect.isfunction(fn)
                and not name.startswith("_")
                and fn.__module__ == module.__name__
                and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
                and all(p.default is not p.empty for p in list(inspect.signature(fn).parameters.values())[2:])
                and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame)
            ):
                jobs[name] = fn
    return jobs
