"""Registry of jobs by name. Each takes a SparkSession and data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.bronze import queries as bronze
from tillhouse.gold import queries as gold
from tillhouse.measures import queries as measures
from tillhouse.ml import queries as ml
from tillhouse.plans import full_run
from tillhouse.quality import queries as quality
from tillhouse.reports import queries as reports
from tillhouse.silver import queries as silver
from tillhouse.usage import queries as usage

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        full_run,
        bronze,
        silver,
        gold,
        quality,
        ml,
        measures,
        reports,
        usage,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and "spark" in inspect.signature(function).parameters
}
