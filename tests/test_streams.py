import os
import tempfile

import pytest

from joinery.model import Snapshot
from joinery.operators import sales as sales_ops
from joinery.streaming import reports
from tests.oracle import assert_same_rows


def _split(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files, numbered in arrival order, with some rows repeated."""
    chunks = df.randomSplit([1.0] * parts, seed=11)
    for i, chunk in enumerate(chunks):
        extra = chunks[i - 1].limit(20) if i else chunk.limit(0)
        (chunk.unionByName(extra).coalesce(1).write
         .parquet(os.path.join(folder, f"batch{i:03d}")))


def _arrive(spark, staged, source, names):
    for n in names:
        for f in os.listdir(os.path.join(staged, n)):
            if f.endswith(".parquet"):
                os.link(os.path.join(staged, n, f), os.path.join(source, f"{n}-{f}"))


def test_monthly_stream_survives_restart(spark, root):
    s = Snapshot(spark, root)
    work = tempfile.mkdtemp(prefix="run-")
    staged, source, out = (os.path.join(work, x) for x in ("staged", "source", "out"))
    os.makedirs(source)
    _split(spark, s.raw("order_details"), staged, 6)
    names = sorted(os.listdir(staged))
    _arrive(spark, staged, source, names[:3])
    first = reports.monthly_sales_stream(spark, source, s.shop_orders, s.products, out)
    assert first.count() > 0
    _arrive(spark, staged, source, names[3:])
    final = reports.monthly_sales_stream(spark, source, s.shop_orders, s.products, out, max_files=2)
    assert_same_rows(final, root, sales_ops.MONTHLY_SALES_SQL, reports.MONTHLY_KEY)


def test_request_volume_survives_restart(spark, root):
    s = Snapshot(spark, root)
    work = tempfile.mkdtemp(prefix="run-")
    staged, source, out = (os.path.join(work, x) for x in ("staged", "source", "out"))
    os.makedirs(source)
    _split(spark, s.raw("order_requests"), staged, 5)
    names = sorted(os.listdir(staged))
    _arrive(spark, staged, source, names[:2])
    reports.request_volume_by_hour(spark, source, out)
    _arrive(spark, staged, source, names[2:])
    final = reports.request_volume_by_hour(spark, source, out)
    assert_same_rows(final, root, reports.REQUEST_VOLUME_BY_HOUR_SQL, ["window_start"])


def _small_files(df, parts=6):
    """A folder that holds ``df`` in ``parts`` small files."""
    source = os.path.join(tempfile.mkdtemp(prefix="run-"), "source")
    df.repartition(parts).write.parquet(source)
    return source, os.path.join(os.path.dirname(source), "out")


def _batches(spark, out, table):
    return spark.read.parquet(f"{out}/{table}.parquet").select("epoch").distinct().count()


def test_small_files_are_one_batch_of_the_hourly_volume(spark, small_root):
    source, out = _small_files(Snapshot(spark, small_root).raw("order_requests"))
    reports.request_volume_by_hour(spark, source, out)
    assert _batches(spark, out, "hour_product") == 1


def test_small_files_of_order_lines_are_one_batch(spark, small_root):
    s = Snapshot(spark, small_root)
    source, out = _small_files(s.raw("order_details"))
    reports.monthly_sales_stream(spark, source, s.shop_orders, s.products, out)
    assert _batches(spark, out, "report") == 1
