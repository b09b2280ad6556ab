"""Health checks that determine whether a run's Gold tables are ready for reporting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.bronze.audit import STALE_AFTER_HOURS
from tillhouse.functions.dates import hours_crossed, timestamp_ntz_literal
from tillhouse.operators.frames import union_all
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality.anomalies import find_orphans

HEALTH_CHECKS_TABLE = "gold_health_checks"
MIN_ROWS = {
    "dim_customers": 100,
    "dim_products": 100,
    "fact_orders": 100,
    "silver_payments": 100,
}


def _evaluate_check(
    name: str,
    df: DataFrame,
    observed: Column,
    pass_condition: Column,
    otherwise: str = "fail",
) -> DataFrame:
    return df.agg(
        F.lit(name).alias("check_name"),
        observed.alias("observed"),
        F.when(pass_condition, "pass").otherwise(otherwise).alias("status"),
    )


def run_health_checks(warehouse: Warehouse) -> DataFrame:
    """Run the row count, freshness and orphan order checks, then store and return the results.

    Orphan orders only warn, because the customer record may arrive in a later load.
    """
    row_count = F.count("*")
    age_hours = hours_crossed(
        F.max("ingestion_timestamp"), timestamp_ntz_literal(warehouse.as_of)
    )
    orders, customers = warehouse.tables("fact_orders", "dim_customers")
    orphans = find_orphans(orders, "customer_key", customers, "customer_key")
    checks = [
        *[
            _evaluate_check(
                f"rows_{name}", warehouse.table(name), row_count, row_count >= min_rows
            )
            for name, min_rows in MIN_ROWS.items()
        ],
        _evaluate_check(
            "freshness",
            warehouse.table("raw_orders"),
            age_hours,
            age_hours <= STALE_AFTER_HOURS,
        ),
        _evaluate_check(
            "orphan_orders", orphans, row_count, row_count == 0, otherwise="warn"
        ),
    ]
    return warehouse.store.overwrite(HEALTH_CHECKS_TABLE, union_all(checks))


def failed_checks(results: DataFrame) -> list[str]:
    """Return the sorted names of the checks with status ``fail``."""
    return sorted(row.check_name for row in results.where("status = 'fail'").collect())
