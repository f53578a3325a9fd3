"""joinery: make-to-order shop analytics on Spark.

The package turns a furniture maker's order, stock and production data into
Spark jobs: bill-of-materials costing and pricing, weekly to yearly sales
reports, customer and review metrics, stock coverage and production planning,
batch order processing under stock and shop-hour limits, and data-quality
checks over tables and change batches.

Subpackages:

* ``sources``   typed table scans, the snapshot sink and the insert-dump loader
* ``functions`` shared column expressions and keyed metrics
* ``operators`` reports, views, checks, change rules and batch operations
* ``plans``     jobs that read a folder of tables, run operators and write results
* ``streaming`` Structured Streaming versions of the incremental jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Pickle this package's functions by value, so Python tasks need no install of it."""
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    import sys
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
