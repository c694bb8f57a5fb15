"""Registry of the queries that run against a data directory, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs import queries as jobs
from shoptrail.models import queries as models
from shoptrail.plans import queries as plans
from shoptrail.quality import queries as quality
from shoptrail.reports import queries as reports

Query = Callable[[SparkSession, str], DataFrame]

# Register every public function defined in each package's ``queries`` module.
QUERIES: dict[str, Query] = {
    name: function
    for module in (jobs, plans, quality, reports, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
