"""Data model of the shop: typed schemas, the constraint registry and snapshots.

Every table is keyed by a BIGINT ``id``. Measures are INT, money DOUBLE,
dates DATE and instants TIMESTAMP_NTZ. The constraint registry below is the
single description of the schema's rules; the quality checks, the ingest job
and the checked inserts all read it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
DATE, TS = T.DateType(), T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in cols])


# Shop tables as stored. Nullability is enforced by the checks, not the scan,
# so raw files with stray NULLs still load and can be quarantined.
SCHEMAS: dict[str, T.StructType] = {
    "categories": _schema(("id", L), ("category_name", S)),
    "parts": _schema(("id", L), ("supplier_id", L), ("part_name", S), ("unit_price", D)),
    "products": _schema(("id", L), ("name", S), ("labor_price", D), ("current_stock", I),
                        ("production_time_hours", I), ("category_id", L), ("margin", D)),
    "product_elements": _schema(("id", L), ("parts_id", L), ("product_id", L), ("quantity", I)),
    "customers": _schema(("id", L), ("first_name", S), ("last_name", S), ("email", S)),
    "addresses": _schema(("id", L), ("customer_id", L), ("address_line_1", S),
                         ("address_line_2", S), ("city", S), ("state", S),
                         ("postal_code", S), ("country", S)),
    "shop_orders": _schema(("id", L), ("customer_id", L), ("order_date", DATE)),
    "order_details": _schema(("id", L), ("product_id", L), ("order_id", L), ("quantity", I),
                             ("unit_price", D), ("discount", I)),
    "production_orders": _schema(("id", L), ("product_id", L), ("quantity", I),
                                 ("order_date", DATE)),
    "reviews": _schema(("id", L), ("product_id", L), ("customer_id", L), ("rating", I),
                       ("review", S)),
    "order_requests": _schema(("seq", L), ("customer_id", L), ("product_id", L),
                              ("quantity", I), ("discount", I), ("requested_at", TS)),
    "product_updates": _schema(("change_id", L), ("product_id", L), ("labor_price", D),
                               ("current_stock", I), ("changed_at", TS)),
    "suppliers": _schema(("id", L), ("supplier_name", S)),
    "shippers": _schema(("id", L), ("shipper_name", S)),
    "payments": _schema(("id", L), ("transaction_id", S), ("payment_date", TS)),
    "shipments": _schema(("id", L), ("order_id", L), ("address_id", L), ("payment_id", L),
                         ("shipper_id", L)),
}

# The ten tables a shop snapshot carries, parents before children.
SHOP_TABLES = ["categories", "parts", "products", "product_elements", "customers",
               "addresses", "shop_orders", "order_details", "production_orders", "reviews"]

# Columns that may hold NULL; every other column of a shop table is mandatory.
OPTIONAL_COLUMNS = {
    "addresses": {"address_line_2", "state", "postal_code"},
    "order_details": {"discount"},
    "reviews": {"review"},
    "payments": {"payment_date"},
}

# Foreign keys as (child table, child column, parent table); parents are keyed by id.
FOREIGN_KEYS = [
    ("products", "category_id", "categories"),
    ("product_elements", "parts_id", "parts"),
    ("product_elements", "product_id", "products"),
    ("order_details", "product_id", "products"),
    ("production_orders", "product_id", "products"),
    ("reviews", "product_id", "products"),
    ("addresses", "customer_id", "customers"),
    ("shop_orders", "customer_id", "customers"),
    ("reviews", "customer_id", "customers"),
    ("order_details", "order_id", "shop_orders"),
]

# Unique keys as (table, rule name, key columns, text key?). Text keys compare
# ignoring case and trailing blanks, the usual default collation of the shop's
# database; leading blanks and accents still matter.
UNIQUE_KEYS = [
    ("categories", "category_name", ["category_name"], True),
    ("customers", "email", ["email"], True),
    ("product_elements", "product_part", ["product_id", "parts_id"], False),
    ("order_details", "order_product", ["order_id", "product_id"], False),
]

# Keys of the supply and delivery tables, which a shop snapshot may lack.
DELIVERY_FOREIGN_KEYS = [
    ("parts", "supplier_id", "suppliers"),
    ("shipments", "order_id", "shop_orders"),
    ("shipments", "address_id", "addresses"),
    ("shipments", "payment_id", "payments"),
    ("shipments", "shipper_id", "shippers"),
]
DELIVERY_UNIQUE_KEYS = [
    ("payments", "transaction_id", ["transaction_id"], True),
    ("shipments", "order", ["order_id"], False),
    ("shipments", "payment", ["payment_id"], False),
]

# Longest text each column may hold, in Unicode characters.
STRING_LIMITS = [
    ("categories", "category_name", 255),
    ("parts", "part_name", 255),
    ("products", "name", 255),
    ("customers", "first_name", 255),
    ("customers", "last_name", 255),
    ("customers", "email", 255),
    ("addresses", "address_line_1", 255),
    ("addresses", "address_line_2", 255),
    ("addresses", "city", 255),
    ("addresses", "state", 255),
    ("addresses", "postal_code", 20),
    ("addresses", "country", 255),
]

DELIVERY_STRING_LIMITS = [
    ("suppliers", "supplier_name", 255),
    ("shippers", "shipper_name", 255),
    ("payments", "transaction_id", 255),
]

RATING_RANGE = (1, 5)
DISCOUNT_RANGE = (0, 100)
DAILY_CAPACITY_HOURS = 160
QUOTE_MARKUP = 1.4
DEFAULT_AS_OF = dt.datetime(2026, 1, 1)

# Column defaults of the schema; "today" and "now" are the as_of clock.
COLUMN_DEFAULTS = {
    "payments": {"payment_date": "now"},
    "parts": {"unit_price": 0.0},
    "products": {"labor_price": 0.0, "current_stock": 0, "production_time_hours": 1,
                 "margin": 1.4},
    "shop_orders": {"order_date": "today"},
    "product_elements": {"quantity": 1},
    "order_details": {"quantity": 1, "unit_price": 0.0, "discount": 0},
    "production_orders": {"quantity": 1, "order_date": "today"},
}

# Tables written partitioned by the year of a date column.
DATED_TABLES = {"shop_orders": "order_date", "production_orders": "order_date"}

# Tables written sorted on the key their lookups use.
SORT_KEYS = {
    "shop_orders": ["customer_id"],
    "order_details": ["order_id"],
    "product_elements": ["product_id"],
    "products": ["category_id"],
    "reviews": ["product_id"],
    "addresses": ["customer_id"],
}

# Tables whose file rows may repeat under one key as exact copies.
REPEATED_KEYS = {"order_details": "id", "order_requests": "seq", "product_updates": "change_id"}


def mandatory_columns(table: str) -> list[str]:
    optional = OPTIONAL_COLUMNS.get(table, set())
    return [f.name for f in SCHEMAS[table].fields if f.name not in optional]


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def one_per_key(df: DataFrame, dealt_by: str, *key: str) -> DataFrame:
    """One row of each key, hash-partitioned by ``dealt_by``, a column of the key, and sorted by the key.

    Nearly all keys differ, so a hash table of them would hold whole partitions
    in memory. Sorted rows take less, can be spilled, and keep their order for a join that follows.
    """
    place = F.row_number().over(Window.partitionBy(*key).orderBy(*key))
    return df.repartition(dealt_by).withColumn("_copy", place).filter("_copy = 1").drop("_copy")


@dataclass
class Snapshot:
    """A set of shop tables read from one folder, loaded lazily by name.

    ``raw(name)`` is the table as stored or replaced; attribute access gives the table
    with repeated deliveries of one key collapsed to a single row.
    """

    spark: SparkSession
    root: str | None = None
    tables: dict[str, DataFrame] = field(default_factory=dict)
    clean: dict[str, DataFrame] = field(default_factory=dict)

    def raw(self, name: str) -> DataFrame:
        if name in self.clean:
            return self.clean[name]
        if name not in self.tables:
            if self.root is None:
                raise KeyError(name)
            self.tables[name] = (self.spark.read.schema(SCHEMAS[name])
                                 .parquet(table_path(self.root, name)))
        return self.tables[name]

    def carries(self, name: str) -> bool:
        """Whether the snapshot has this table."""
        if name in self.clean or name in self.tables:
            return True
        return self.root is not None and path_exists(self.spark, table_path(self.root, name))

    def table(self, name: str) -> DataFrame:
        if name in self.clean:
            return self.clean[name]
        df = self.raw(name)
        key = REPEATED_KEYS.get(name)
        return one_per_key(df, key, key) if key else df

    def order_lines(self) -> DataFrame:
        """Distinct order lines, hash-partitioned by order id.

        Copies of a line share its order id, so removing them within the
        order-id partitioning gives the same rows as de-duplicating on id,
        and a following join or aggregate on order_id reuses the same
        shuffle instead of adding a second one.
        """
        if "order_details" in self.clean:
            return self.clean["order_details"]
        return one_per_key(self.raw("order_details"), "order_id", "order_id", "id")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def with_tables(self, **tables: DataFrame) -> "Snapshot":
        """A snapshot where the given tables replace these, taken as already clean."""
        clean = dict(self.clean)
        clean.update(tables)
        return Snapshot(self.spark, self.root, dict(self.tables), clean)
