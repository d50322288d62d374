"""Raw source tables and their declared schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMAS = {
    "raw_order_items": (
        "order_id bigint, item_seq int, dt string, product_id string, customer_id string, channel string, "
        "quantity string, unit_price string, discount_pct string, tax_amount string, landing_date date"
    ),
    "raw_products": (
        "product_id string, brand_code string, category_code string, weight_grams string, "
        "length_cm string, width_cm string, height_cm string, rating_count string, title string"
    ),
    "raw_customers": "customer_id string, full_name string, email string, phone string, region string",
    "raw_brands": "brand_code string, brand_name string, category_code string",
    "raw_categories": "category_code string, category_name string",
    "raw_dates": "date string, year string, day_name string, quarter string, week_of_year string",
    "raw_orders": (
        "order_id bigint, customer_id string, status string, amount decimal(12,2), "
        "order_time timestamp_ntz, extract_date date"
    ),
    "customer_updates": (
        "change_seq bigint, operation string, changed_at timestamp_ntz, customer_id string, "
        "full_name string, email string, phone string, region string, loyalty_tier string"
    ),
    "product_snapshots": (
        "product_id string, snapshot_date date, brand_code string, category_code string, "
        "weight_grams string, rating_count string"
    ),
    "taxi_trips": (
        "pickup_time timestamp_ntz, dropoff_time timestamp_ntz, trip_distance double, "
        "fare_amount double, pickup_zip int, dropoff_zip int"
    ),
    "audit_events": (
        "event_id bigint, event_time timestamp_ntz, logged_at timestamp_ntz, action_name string, "
        "principal string, object_name string, status_code int, source_tables array<string>, "
        "request_params string"
    ),
    "group_members": "member_name string, group_name string",
    "membership_periods": "member_name string, group_name string, valid_from timestamp_ntz, valid_to timestamp_ntz",
    "object_owners": "object_name string, owner_name string",
}

# Dimensions of the order lines, delivered as full exports. Each has a raw_, a bronze_ and a silver_ table.
DIMENSIONS = ("brands", "categories", "dates", "products", "customers")


def declared_columns(name: str) -> dict[str, str]:
    """Return a mapping of column name to SQL type for a source table."""
    return dict(column.split() for column in SCHEMAS[name].split(", "))


def with_missing_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add any missing columns as nulls of the given SQL type."""
    missing = {
        name: lit(None).cast(data_type)
        for name, data_type in columns.items()
        if name not in df.columns
    }
    return df.withColumns(missing)


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the source table at ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
