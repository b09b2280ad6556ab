"""Predefined Bronze jobs that run against a data directory.

``settings`` are passed to ``Warehouse``: ``store`` (defaults to a temporary store) and the
``as_of`` timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.bronze import ingest, profile
from tillhouse.operators.frames import union_all
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import map_concurrently
from tillhouse.sources.feeds import FEEDS, Feed
from tillhouse.sources.scratch import create_scratch_folder


def bronze_profile(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Profile null counts, distinct counts and string lengths for every raw field.

    Used for initial exploration of a feed and as the basis for Silver's cleaning rules.
    """
    return profile.profile_fields(Warehouse(spark, data_dir, **settings).raw_tables())


def bronze_cardinality_approx(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Estimate the cardinality of every raw field. Much cheaper than the exact profile."""
    return profile.estimate_cardinality(
        Warehouse(spark, data_dir, **settings).raw_tables()
    )
