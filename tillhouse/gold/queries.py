"""Predefined Gold jobs that run against a data directory.

``settings`` are passed to ``Warehouse``: ``store`` (defaults to a temporary store) and the
``as_of`` timestamp.
"""

from pyspark.sql import DataFrame, SparkSession
from tillhouse.plans.catalog import SILVER_TABLES
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.store import Store


def dim_customers(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Publish the customer dimension with state name, order history and spend."""
    return Warehouse(spark, data_dir, **settings).publish("dim_customers")


def dim_products(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Publish the product dimension with English category names and sales and review metrics."""
    return Warehouse(spark, data_dir, **settings).publish("dim_products")


def dim_sellers(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Publish the seller dimension with state name and sales metrics."""
    return Warehouse(spark, data_dir, **settings).publish("dim_sellers")


def dim_time(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Publish the calendar dimension, using the latest order ingestion date as today."""
    return Warehouse(spark, data_dir, **settings).publish("dim_time")


def fact_orders(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Publish the order fact table: one row per order, clustered by purchase date.

    Nearly every report and model reads this table, and most filter it by date range.
    """
    return Warehouse(spark, data_dir, **settings).publish("fact_orders")


def fact_order_items(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Publish the order item fact table: one row per unit sold, clustered by purchase date.

    Use this table for product and seller metrics, since an order can include several of each.
    """
    return Warehouse(spark, data_dir, **settings).publish("fact_order_items")
