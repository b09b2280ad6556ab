"""Transformations that build the seven Silver tables from raw records.

Each builder parses the raw strings, then deduplicates to the latest record per key. Parsing comes
first because typed values are several times smaller to shuffle than strings.

Feeds arrive independently, so an item may reference a late-arriving order, product or seller.
These keys get an inferred placeholder row so that downstream joins do not drop the item.
Placeholders have a null ingestion timestamp, so any real record takes precedence.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import hours_crossed
from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.numbers import money
from tillhouse.functions.parsing import read_number, read_timestamp, read_whole_number
from tillhouse.functions.text import (
    lower_label,
    place_name,
    trimmed_length,
    upper_code,
    zip_prefix,
)
from tillhouse.operators.frames import create_literal_df, union_all
from tillhouse.operators.ranking import get_latest_per_key
from tillhouse.sources.feeds import LOAD_ORDER_COLUMNS

UNKNOWN = "UNKNOWN"
MIN_ZIP_LENGTH = 3

# Default values for inferred members until the real record arrives. Other columns are null.
INFERRED_ORDER = {"customer_id": UNKNOWN, "order_status": "UNAVAILABLE"}
INFERRED_CUSTOMER = {
    "customer_unique_id": UNKNOWN,
    "customer_zip_code_prefix": "00000",
    "customer_city": "Unknown",
    "customer_state": "UN",
    "is_invalid_zip": False,
    "is_missing_city": False,
}
INFERRED_PRODUCT = {
    "product_category_name": "unknown",
    "product_name_length": 1,
    "product_description_length": 1,
    "product_photos_qty": 0,
    "product_weight_g": 0,
    "product_length_cm": 0,
    "product_height_cm": 0,
    "product_width_cm": 0,
}
INFERRED_SELLER = {
    "seller_zip_code_prefix": "00000",
    "seller_city": "Unknown",
    "seller_state": "UN",
}

ORDER_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
PRODUCT_SIZE_COLUMNS = ("product_length_cm", "product_height_cm", "product_width_cm")


def get_latest_or_inferred_records(
    records_df: DataFrame,
    key: str,
    referencing_df: DataFrame,
    defaults: Mapping[str, object],
    origin: Column | str = "inferred_from_items",
) -> DataFrame:
    """Return the latest record per non-null key, inferring rows for keys that have no record.

    Keys found only in ``referencing_df`` get a placeholder with ``origin`` as its ``source_file``.
    Records and placeholders are ranked together, so only one shuffle is needed.
    """
    default_columns = [
        F.lit(value).cast(records_df.schema[name].dataType).alias(name)
        for name, value in defaults.items()
    ]
    placeholders_df = referencing_df.select(
        key, *default_columns, F.lit(origin).alias("source_file")
    )
    candidates_df = union_all([records_df, placeholders_df]).where(
        F.col(key).isNotNull()
    )
    return get_latest_per_key(candidates_df, [key], LOAD_ORDER_COLUMNS).select(
        *[name for name in records_df.columns if name not in LOAD_ORDER_COLUMNS],
        F.col("ingestion_timestamp").isNull().cast("int").alias("is_inferred"),
        *LOAD_ORDER_COLUMNS,
    )


def orders(raw_orders: DataFrame, raw_order_items: DataFrame) -> DataFrame:
    """Build orders with parsed timestamps, calendar days to delivery and delivery performance."""
    typed_df = raw_orders.select(
        "order_id",
        "customer_id",
        upper_code("order_status").alias("order_status"),
        *[read_timestamp(name).alias(name) for name in ORDER_TIMESTAMP_COLUMNS],
        *LOAD_ORDER_COLUMNS,
    )
    purchase_date = F.to_date("order_purchase_timestamp")
    delivered_at = F.col("order_delivered_customer_date")
    estimated_delivery = F.col("order_estimated_delivery_date")
    return get_latest_or_inferred_records(
        typed_df, "order_id", raw_order_items, INFERRED_ORDER
    ).select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        purchase_date.alias("order_purchase_date"),
        "order_approved_at",
        "order_delivered_carrier_date",
        delivered_at,
        estimated_delivery,
        F.datediff(F.to_date(delivered_at), purchase_date).alias(
            "actual_delivery_days"
        ),
        F.datediff(F.to_date(estimated_delivery), purchase_date).alias(
            "estimated_delivery_days"
        ),
        F.when(delivered_at <= estimated_delivery, "ON_TIME")
        .when(delivered_at > estimated_delivery, "LATE")
        .otherwise("PENDING")
        .alias("delivery_performance"),
        "is_inferred",
        *LOAD_ORDER_COLUMNS,
    )


def standardize_customer_records(raw_customers: DataFrame) -> DataFrame:
    """Standardize each customer record's address. Data quality flags use the raw values."""
    return raw_customers.select(
        "customer_id",
        "customer_unique_id",
        zip_prefix("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        place_name("customer_city").alias("customer_city"),
        upper_code("customer_state").alias("customer_state"),
        (trimmed_length("customer_zip_code_prefix") < MIN_ZIP_LENGTH).alias(
            "is_invalid_zip"
        ),
        (trimmed_length("customer_city") == 0).alias("is_missing_city"),
        *LOAD_ORDER_COLUMNS,
    )


def customers(raw_customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Build customers, always including the ``UNKNOWN`` member that inferred orders reference."""
    unknown_df = create_literal_df(
        raw_orders.sparkSession, [[UNKNOWN]], "customer_id string"
    )
    return get_latest_or_inferred_records(
        standardize_customer_records(raw_customers),
        "customer_id",
        raw_orders.select("customer_id").union(unknown_df),
        INFERRED_CUSTOMER,
        origin=F.when(F.col("customer_id") == UNKNOWN, "system").otherwise(
            "inferred_from_orders"
        ),
    )


def _compute_volume(length: Column, height: Column, width: Column) -> Column:
    """Multiply the three dimensions, rounding only once, to two decimal places.

    The exact result can have 45 digits, which Spark would round to its maximum precision of 38.
    To avoid that, the area's fractional part is multiplied separately and truncated to six places.
    """
    area = length * height
    fractional_term = (area % 1).cast("decimal(12,12)") * width
    truncated_term = (fractional_term - fractional_term % F.expr("0.000001")).cast(
        "decimal(15,6)"
    )
    integer_term = area.cast("bigint").cast("decimal(18,0)") * width
    return (integer_term + truncated_term).cast("decimal(30,2)")


def products(raw_products: DataFrame, raw_order_items: DataFrame) -> DataFrame:
    """Build products with volume and weight category. A null weight maps to ``VERY_HEAVY``."""
    measurement_columns = ("product_weight_g", *PRODUCT_SIZE_COLUMNS)
    typed_df = raw_products.select(
        "product_id",
        lower_label("product_category_name").alias("product_category_name"),
        read_whole_number("product_name_lenght").alias("product_name_length"),
        read_whole_number("product_description_lenght").alias(
            "product_description_length"
        ),
        F.zeroifnull(read_whole_number("product_photos_qty")).alias(
            "product_photos_qty"
        ),
        *[read_number(name).alias(name) for name in measurement_columns],
        *LOAD_ORDER_COLUMNS,
    )
    weight_g = F.col("product_weight_g")
    return get_latest_or_inferred_records(
        typed_df, "product_id", raw_order_items, INFERRED_PRODUCT
    ).select(
        "product_id",
        "product_category_name",
        "product_name_length",
        "product_description_length",
        "product_photos_qty",
        *[F.col(name).cast("double") for name in measurement_columns],
        _compute_volume(*map(F.zeroifnull, PRODUCT_SIZE_COLUMNS)).alias(
            "product_volume_cm3"
        ),
        F.when(weight_g <= 500, "LIGHT")
        .when(weight_g <= 2000, "MEDIUM")
        .when(weight_g <= 10000, "HEAVY")
        .otherwise("VERY_HEAVY")
        .alias("weight_category"),
        "is_inferred",
        *LOAD_ORDER_COLUMNS,
    )


def sellers(raw_sellers: DataFrame, raw_order_items: DataFrame) -> DataFrame:
    """Build sellers with standardized addresses."""
    typed_df = raw_sellers.select(
        "seller_id",
        zip_prefix(F.trim("seller_zip_code_prefix")).alias("seller_zip_code_prefix"),
        place_name("seller_city").alias("seller_city"),
        upper_code("seller_state").alias("seller_state"),
        *LOAD_ORDER_COLUMNS,
    )
    return get_latest_or_inferred_records(
        typed_df, "seller_id", raw_order_items, INFERRED_SELLER
    )


def order_items(raw_order_items: DataFrame) -> DataFrame:
    """Build order items with total value and freight percentage, based on unrounded amounts."""
    key_columns = ["order_id", "order_item_id"]
    typed_df = raw_order_items.select(
        "order_id",
        read_whole_number("order_item_id").alias("order_item_id"),
        "product_id",
        "seller_id",
        read_timestamp("shipping_limit_date").alias("shipping_limit_date"),
        read_number("price").alias("price"),
        read_number("freight_value").alias("freight_value"),
        *LOAD_ORDER_COLUMNS,
    ).dropna(subset=key_columns)
    price = F.col("price")
    freight = F.col("freight_value")
    freight_percentage = (freight * 100 / price).cast("decimal(20,2)")
    return get_latest_per_key(typed_df, key_columns, LOAD_ORDER_COLUMNS).select(
        surrogate_key(*key_columns).alias("order_item_key"),
        *key_columns,
        "product_id",
        "seller_id",
        "shipping_limit_date",
        money(price).alias("price"),
        money(freight).alias("freight_value"),
        money(price + freight).alias("total_item_value"),
        F.when(price > 0, freight_percentage).otherwise(0).alias("freight_percentage"),
        *LOAD_ORDER_COLUMNS,
    )


def payments(raw_payments: DataFrame) -> DataFrame:
    """Build payments with the installment amount. A null sequence number is a valid key value."""
    key_columns = ["order_id", "payment_sequential"]
    typed_df = raw_payments.where(F.col("order_id").isNotNull()).select(
        "order_id",
        read_whole_number("payment_sequential").alias("payment_sequential"),
        lower_label("payment_type").alias("payment_type"),
        read_whole_number("payment_installments").alias("payment_installments"),
        read_number("payment_value").alias("payment_value"),
        *LOAD_ORDER_COLUMNS,
    )
    value = F.col("payment_value")
    installments = F.col("payment_installments")
    return get_latest_per_key(typed_df, key_columns, LOAD_ORDER_COLUMNS).select(
        surrogate_key(*key_columns).alias("payment_key"),
        *key_columns,
        "payment_type",
        installments,
        money(value).alias("payment_value"),
        money(value / F.greatest(installments, F.lit(1))).alias("installment_value"),
        *LOAD_ORDER_COLUMNS,
    )


def reviews(raw_reviews: DataFrame) -> DataFrame:
    """Build reviews with sentiment, a ``has_comment`` flag and response time in hours."""
    typed_df = raw_reviews.where(F.col("review_id").isNotNull()).select(
        "review_id",
        "order_id",
        read_whole_number("review_score").alias("review_score"),
        "review_comment_title",
        "review_comment_message",
        read_timestamp("review_creation_date").alias("review_creation_date"),
        read_timestamp("review_answer_timestamp").alias("review_answer_timestamp"),
        *LOAD_ORDER_COLUMNS,
    )
    score = F.col("review_score")
    response_time = hours_crossed("review_creation_date", "review_answer_timestamp")
    return get_latest_per_key(typed_df, ["review_id"], LOAD_ORDER_COLUMNS).select(
        "review_id",
        "order_id",
        score,
        F.when(score >= 4, "POSITIVE")
        .when(score == 3, "NEUTRAL")
        .when(score <= 2, "NEGATIVE")
        .alias("sentiment_category"),
        (trimmed_length("review_comment_message") > 0).alias("has_comment"),
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
        response_time.alias("response_time_hours"),
        *LOAD_ORDER_COLUMNS,
    )
