"""Streaming reports: monthly sales and hourly request volume kept current as rows arrive.

Both jobs read a folder of Parquet files as a stream, drop rows delivered
twice with Spark's streaming de-duplication state, keep a running aggregate
in the state store, and publish each micro-batch's updated groups, of which
the latest counts, so a stop and restart from the checkpoint neither loses
nor double-counts a row. Late rows are never dropped: there is no
watermark, so every group stays open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinery.functions.expressions import line_total
from joinery.streaming.batches import add_batch, arriving, latest, read_batches, run_available

MONTHLY_KEY = ["sales_year", "sales_month", "product_name"]


REPORT = "sales_year int, sales_month int, product_name string, total_quantity long, total_revenue double"
HOUR_PRODUCT = "window_start timestamp_ntz, product_id long, requests long, units long"


def monthly_sales_stream(spark: SparkSession, lines_source: str, orders: DataFrame,
                         products: DataFrame, out: str, max_files: int | None = None) -> DataFrame:
    """Keep the monthly sales report current while order lines arrive in ``lines_source``.

    Orders and products are fixed lookups joined to each micro-batch. The
    stream is processed up to the files present now; running it again with
    the same ``out`` resumes from its checkpoint. Returns the current report.
    """
    lines = arriving(spark, lines_source, "order_details", max_files)
    o = orders.select(F.col("id").alias("order_id"), "order_date")
    p = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    report = (lines.dropDuplicates(["id"])
              .join(o, "order_id", "inner").join(p, "product_id", "inner")
              .groupBy(F.year("order_date").alias("sales_year"),
                       F.month("order_date").alias("sales_month"), "product_name")
              .agg(F.sum("quantity").cast("bigint").alias("total_quantity"),
                   F.sum(line_total()).alias("total_revenue")))
    run_available(report, out, lambda batch, epoch: add_batch(batch, out, "report", epoch), "update")
    return current_monthly_sales(spark, out)


def current_monthly_sales(spark: SparkSession, out: str) -> DataFrame:
    """The report as last published by ``monthly_sales_stream`` under ``out``."""
    return latest(read_batches(spark, out, "report", REPORT), *MONTHLY_KEY).drop("epoch")


def request_volume_by_hour(spark: SparkSession, requests_source: str, out: str,
                           max_files: int | None = None) -> DataFrame:
    """Requests, units and distinct products per hour of request time, late rows included.

    The running state is kept per (hour, product), which makes the distinct
    product count exact: the hourly figures are a roll-up of the published
    per-product rows.
    """
    reqs = arriving(spark, requests_source, "order_requests", max_files)
    per_product = (reqs.dropDuplicates(["seq"])
                   .groupBy(F.window("requested_at", "1 hour").start.alias("window_start"),
                            "product_id")
                   .agg(F.count("*").alias("requests"), F.sum("quantity").alias("units")))
    run_available(per_product, out, lambda batch, epoch: add_batch(batch, out, "hour_product", epoch), "update")
    return current_request_volume(spark, out)


def current_request_volume(spark: SparkSession, out: str) -> DataFrame:
    """Hourly request volume as last published by ``request_volume_by_hour``."""
    rows = latest(read_batches(spark, out, "hour_product", HOUR_PRODUCT), "window_start", "product_id")
    return (rows.groupBy("window_start")
            .agg(F.sum("requests").cast("bigint").alias("requests"),
                 F.sum("units").cast("bigint").alias("units"),
                 F.count("*").alias("products")))


# DuckDB statement of the hourly volume over the whole request table, used to test it.
REQUEST_VOLUME_BY_HOUR_SQL = """
SELECT date_trunc('hour', requested_at) AS window_start, COUNT(*) AS requests,
       CAST(SUM(quantity) AS BIGINT) AS units, COUNT(DISTINCT product_id) AS products
FROM (SELECT DISTINCT * FROM order_requests) GROUP BY 1
"""
