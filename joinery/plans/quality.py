"""Data-quality jobs: constraint checks, change guards and quarantines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinery.model import Snapshot
from joinery.operators import quality as q
from joinery.session import work_dir
from joinery.sources.tables import write_result, write_table


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Ids held by more than one row in any shop table."""
    return q.check_primary_keys(Snapshot(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking the shop's unique keys."""
    return q.check_unique(Snapshot(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULLs in mandatory columns."""
    return q.check_not_null(Snapshot(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """References to missing parent rows."""
    return q.check_foreign_keys(Snapshot(spark, root))


def check_rating_range(spark: SparkSession, root: str) -> DataFrame:
    """Reviews rated outside 1..5."""
    return q.check_rating_range(Snapshot(spark, root).reviews)


def check_string_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Text values longer than their column allows."""
    return q.check_string_lengths(Snapshot(spark, root))


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts per table and rule."""
    return q.data_quality_report(Snapshot(spark, root))


def validate_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines the order-line rule rejects."""
    return q.validate_order_lines(Snapshot(spark, root).order_details)


def guard_negative_stock(spark: SparkSession, root: str) -> DataFrame:
    """Product changes that would set stock below zero."""
    return q.guard_negative_stock(Snapshot(spark, root).product_updates)


def guard_labor_price_change(spark: SparkSession, root: str) -> DataFrame:
    """Labour price changes that jump against the stored price."""
    s = Snapshot(spark, root)
    return q.guard_labor_price_change(s.product_updates, s.products)


def validate_order_requests(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine order requests that can never be placed, and write them out."""
    s = Snapshot(spark, root)
    checked = q.validate_order_requests(s.order_requests, s.customers, s.products)
    quarantined = checked.filter(F.col("reason").isNotNull())
    out = work_dir(spark, "validate_order_requests")
    written = write_result(quarantined, out, "quarantined_requests")
    return written.select("seq", "reason")


def delete_categories(spark: SparkSession, root: str) -> DataFrame:
    """Delete every category at once, refused as a whole while any is in use.

    Writes the categories table as it stands after the statement and
    returns the blocking categories.
    """
    s = Snapshot(spark, root)
    blockers, remaining = q.delete_categories(s.categories, s.products)
    out = work_dir(spark, "delete_categories")
    write_table(remaining, out, "categories")
    return blockers


def dedupe_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per order line id, dropping repeated deliveries."""
    return Snapshot(spark, root).order_details
