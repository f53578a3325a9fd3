"""Laws the jobs keep whatever the partitioning or the batch."""

import pytest
from joinery.plans import metrics, reports, sales


def _rows(df, key):
    return {tuple(r[k] for k in key): tuple(r) for r in df.collect()}


@pytest.mark.parametrize("job,key", [
    (sales.weekly_sales, ["sales_year", "sales_week", "product_name"]),
    (reports.weekly_category_sales, ["category_name", "sales_year", "sales_week"]),
    (metrics.stock_coverage_days, ["product_id"]),
])
def test_results_do_not_depend_on_partitioning(spark, small_root, job, key):
    got = []
    for parts in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            got.append(_rows(job(spark, small_root), key))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")
    a, b = got
    assert a.keys() == b.keys()
    for k in a:
        for x, y in zip(a[k], b[k]):
            assert x == y or (isinstance(x, float) and abs(x - y) <= 1e-9 * max(1.0, abs(x))), k
