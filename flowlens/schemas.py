"""Declared schemas of the input tables; nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

FLOWS = StructType([
    StructField("bucket_ts", TimestampType()),
    StructField("customer_id", LongType()),
    StructField("flows", LongType()),
    StructField("error", BooleanType()),
    StructField("drop_reason", StringType()),
    StructField("modules", StringType()),
    StructField("region_id", StringType()),
    StructField("ingest_ts", TimestampType()),
])

# The seven fields a flow export line carries, in line order.
EXPORT_FIELDS = ["bucket_ts", "customer_id", "flows", "error", "drop_reason", "modules", "region_id"]

FLOW_VALUE_COLUMNS = EXPORT_FIELDS

ACCOUNTS = StructType([
    StructField("config_id", LongType()),
    StructField("account", StringType()),
    StructField("updated_at", TimestampType()),
])

DROP_REASONS = StructType([
    StructField("drop_reason", StringType()),
    StructField("category", StringType()),
])

REGIONS = StructType([
    StructField("region_id", IntegerType()),
    StructField("region_name", StringType()),
    StructField("country_code", StringType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
])

DUTY_REQUESTS = StructType([
    StructField("request_id", LongType()),
    StructField("ticket", StringType()),
    StructField("start_arg", StringType()),
    StructField("end_arg", StringType()),
    StructField("tz", StringType()),
    StructField("requested_at", TimestampType()),
])

FLOW_EXPORTS = StructType([
    StructField("export_id", LongType()),
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
])

TABLE_SCHEMAS = {
    "flows": FLOWS,
    "accounts": ACCOUNTS,
    "drop_reasons": DROP_REASONS,
    "regions": REGIONS,
    "duty_requests": DUTY_REQUESTS,
    "flow_exports": FLOW_EXPORTS,
}
