"""Declared schemas of the six tables. Every reader uses these; none infers a schema."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(10, 2)
FRACTION = DecimalType(5, 4)

MENU_ITEMS = StructType(
    [
        StructField("menu_item_id", LongType()),
        StructField("item_name", StringType()),
        StructField("category", StringType()),
        StructField("price", MONEY),
    ]
)

STAFFING_METRICS = StructType(
    [
        StructField("shift_id", StringType()),
        StructField("shift_time", StringType()),
        StructField("staff_count", IntegerType()),
        StructField("experience_level", StringType()),
        StructField("workload_level", StringType()),
    ]
)

# Order lines as they arrive: date and time are raw text.
ORDER_DETAILS_RAW = StructType(
    [
        StructField("order_details_id", LongType()),
        StructField("order_id", LongType()),
        StructField("order_date", StringType()),
        StructField("order_time", StringType()),
        StructField("item_id", LongType()),
    ]
)

# Order lines after ingest: a real date and 24-hour HH:mm:ss text.
ORDER_DETAILS_TYPED = StructType(
    [
        StructField("order_details_id", LongType()),
        StructField("order_id", LongType()),
        StructField("order_date", DateType()),
        StructField("order_time", StringType()),
        StructField("item_id", LongType()),
    ]
)

OPERATIONAL_METRICS = StructType(
    [
        StructField("order_id", LongType()),
        StructField("order_type", StringType()),
        StructField("prep_time", IntegerType()),
        StructField("wait_time", IntegerType()),
        StructField("shift_id", StringType()),
    ]
)

CUSTOMER_FEEDBACK = StructType(
    [
        StructField("order_id", LongType()),
        StructField("ratings", IntegerType()),
        StructField("complaint_type", StringType()),
    ]
)

LAYOFFS = StructType(
    [
        StructField("company", StringType()),
        StructField("industry", StringType()),
        StructField("country", StringType()),
        StructField("stage", StringType()),
        StructField("date", DateType()),
        StructField("total_laid_off", IntegerType()),
        StructField("percentage_laid_off", FRACTION),
        StructField("funds_raised_millions", IntegerType()),
    ]
)

TABLE_SCHEMAS = {
    "menu_items": MENU_ITEMS,
    "staffing_metrics": STAFFING_METRICS,
    "order_details": ORDER_DETAILS_RAW,
    "operational_metrics": OPERATIONAL_METRICS,
    "customer_feedback": CUSTOMER_FEEDBACK,
    "layoffs": LAYOFFS,
}
