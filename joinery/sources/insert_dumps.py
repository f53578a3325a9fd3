"""Seed and export files of one-line INSERT statements: a distributed reader and writer.

Each line holds ``insert into Table (col, ...) values (v, ...);``. Columns
bind by name, so files may list them in any order or leave some out; an
omitted column takes the schema default, while an explicit ``null`` stays
NULL. Strings are single-quoted with ``''`` for a quote and may hold commas;
line breaks inside a string are written as ``' + CHAR(10) + '`` so every
statement stays on one line;
dates are ``M/d/yyyy`` (ISO dates are read too). ``USE`` lines,
``--`` comments and blank lines are skipped. A line that does not parse, names
an unknown table or column, or holds a value that does not convert to its
column's type is returned as a reject with its reason instead of failing
the load.

Parsing is plain Spark SQL over ``spark.read.text``: a regular expression
splits each statement, ``regexp_extract_all`` tokenizes the values and
``try_cast`` / ``try_to_date`` convert them, so files are read in parallel
and no line passes through Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from joinery.model import COLUMN_DEFAULTS, SCHEMAS

# File table names of the shop's dumps and the tables they load into.
DUMP_TABLES = {
    "category": "categories", "parts": "parts", "products": "products",
    "productelements": "product_elements", "customers": "customers",
    "addresses": "addresses", "orders": "shop_orders", "orderdetails": "order_details",
    "companyorders": "production_orders", "reviews": "reviews",
    "partssupplier": "suppliers", "shippers": "shippers", "payments": "payments",
    "shipments": "shipments",
}
DUMP_NAMES = {v: k for k, v in DUMP_TABLES.items()}

# Quoted strings are matched with an unrolled, possessive loop: Java's regex
# engine recurses once per character on an alternation like (?:[^']|'')*,
# which overflows the stack on long texts.
_PIECE = r"'[^']*+(?:''[^']*+)*+'|(?i:char)\(\d+\)"
_TOKEN = rf"(?:{_PIECE})(?:\s*\+\s*(?:{_PIECE}))*+|[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:null)"
_STATEMENT = (r"(?i)^\s*insert\s+into\s+(?:\[?dbo\]?\.)?\[?(\w+)\]?\s*\(([^)]*)\)\s*values\s*"
              rf"\(\s*((?:{_TOKEN})\s*(?:,\s*(?:{_TOKEN})\s*)*+)\)\s*;?\s*$")
_SKIP = r"(?i)^\s*($|--|use\s)"


def _decode(token: Column, kind: T.DataType) -> Column:
    """A token as a typed value: NULL for bare null, unquoted strings, typed casts."""
    t = F.trim(token)
    quoted = t.startswith("'") | F.lower(t).startswith("char(")
    pieces = F.regexp_extract_all(t, F.lit(_PIECE), 0)
    unquoted = F.transform(pieces, lambda p: F.when(
        p.startswith("'"), F.regexp_replace(p.substr(F.lit(2), F.length(p) - 2), "''", "'"))
        .otherwise(F.chr(F.regexp_extract(p, r"(\d+)", 1).cast("int"))))
    text = F.when(quoted, F.array_join(unquoted, "")).otherwise(t)
    bare_null = ~quoted & (F.lower(t) == "null")
    if isinstance(kind, T.DateType):
        value = F.coalesce(F.try_to_date(text, "M/d/yyyy"),
                           F.try_to_date(text, "yyyy-MM-dd"))
    elif isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        value = F.coalesce(F.try_to_date(text, "M/d/yyyy").cast(kind), text.try_cast(kind))
    elif isinstance(kind, T.StringType):
        value = text
    else:
        value = text.try_cast(kind)
    return F.when(bare_null, F.lit(None).cast(kind)).otherwise(value)


def read_insert_dumps(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Statement lines split into file, line, table, column names and value tokens."""
    return split_statements(spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")))


def split_statements(lines: DataFrame) -> DataFrame:
    """The statements in the column ``line``, split into dump table, column names and value tokens."""
    stmt = F.col("line")
    return lines.filter(~stmt.rlike(_SKIP)).select(
        *lines.columns,
        F.lower(F.regexp_extract(stmt, _STATEMENT, 1)).alias("dump_table"),
        F.transform(F.split(F.regexp_extract(stmt, _STATEMENT, 2), ","),
                    lambda c: F.lower(F.trim(F.regexp_replace(c, r"[\[\]]", "")))).alias("names"),
        F.regexp_extract_all(F.regexp_extract(stmt, _STATEMENT, 3), F.lit(_TOKEN), 0).alias("tokens"),
        stmt.rlike(_STATEMENT).alias("parsed"))


def statement_values(stmts: DataFrame) -> DataFrame:
    """Add each statement's table, its values by column name and the reason why it has none.

    A statement that names a column twice has no values either.
    """
    table = F.element_at(F.create_map(*[x for k, v in DUMP_TABLES.items()
                                        for x in (F.lit(k), F.lit(v))]), F.col("dump_table"))
    fits = (F.size("names") == F.size("tokens")) & (F.size(F.array_distinct("names")) == F.size("names"))
    return (stmts.withColumn("table_name", F.when(F.col("parsed"), table))
            .withColumn("values", F.when(F.col("parsed") & fits, F.map_from_arrays("names", "tokens")))
            .withColumn("reason", F.when(~F.col("parsed"), F.lit("unparsable"))
                        .when(F.col("table_name").isNull(), F.lit("unknown_table"))
                        .when(F.col("values").isNull(), F.lit("column_count"))))


def typed_rows(stmts: DataFrame, name: str, as_of: dt.datetime, *keep: str) -> DataFrame:
    """Rows of one table from its statements: the columns ``keep``, typed values and ``_reason`` if any is unfit."""
    schema = SCHEMAS[name]
    defaults = COLUMN_DEFAULTS.get(name, {})
    known = F.array(*[F.lit(f.name) for f in schema.fields])
    decoded = [F.size(F.array_except(F.map_keys("values"), known)).alias("_unknown")]
    for i, f in enumerate(schema.fields):
        token = F.col("values")[f.name]
        decoded += [_decode(token, f.dataType).alias(f"_v{i}"),
                    F.map_contains_key("values", F.lit(f.name)).alias(f"_p{i}"),
                    (F.lower(F.trim(token)) == "null").alias(f"_n{i}")]
    bad = F.lit(False)
    cols = []
    for i, f in enumerate(schema.fields):
        v, present, null = F.col(f"_v{i}"), F.col(f"_p{i}"), F.col(f"_n{i}")
        bad = bad | (present & v.isNull() & ~F.coalesce(null, F.lit(False)))
        default = {"today": as_of.date(), "now": as_of}.get(defaults.get(f.name), defaults.get(f.name))
        cols.append(F.when(present, v).otherwise(F.lit(default).cast(f.dataType)).alias(f.name))
    reason = F.when(F.col("_unknown") > 0, F.lit("unknown_column")).when(bad, F.lit("bad_value"))
    return stmts.select(*keep, *decoded).select(*keep, *cols, reason.alias("_reason"))


def load_insert_dumps(spark: SparkSession, paths: str | list[str], as_of: dt.datetime,
                      tables: list[str] | None = None,
                      stage: str | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load dump files into typed tables; return ({table: rows}, rejects).

    Rejects hold file, line and reason: unparsable, unknown_table,
    column_count, unknown_column or bad_value. With ``stage``, the split
    statements are written there once, so loading many tables parses the
    files once instead of once per table.
    """
    stmts = read_insert_dumps(spark, paths)
    if stage:
        stmts.write.parquet(stage)
        stmts = spark.read.parquet(stage)
    stmts = statement_values(stmts)
    loaded, rejects = {}, [stmts.filter("reason is not null").select("file", "line", "reason")]
    for name in tables or sorted(set(DUMP_TABLES.values())):
        rows = typed_rows(stmts.filter((F.col("table_name") == name) & F.col("reason").isNull()), name, as_of,
                          "file", "line")
        rejects.append(rows.filter("_reason is not null").select("file", "line", F.col("_reason").alias("reason")))
        loaded[name] = rows.filter("_reason is null").select(*SCHEMAS[name].fieldNames())
    out = rejects[0]
    for r in rejects[1:]:
        out = out.unionByName(r)
    return loaded, out


def _literal(col: str, kind: T.DataType) -> Column:
    c = F.col(col)
    if isinstance(kind, T.StringType):
        escaped = F.regexp_replace(F.regexp_replace(c, "'", "''"), "\r", "' + CHAR(13) + '")
        text = F.concat(F.lit("'"), F.regexp_replace(escaped, "\n", "' + CHAR(10) + '"), F.lit("'"))
    elif isinstance(kind, T.DateType):
        text = F.concat(F.lit("'"), F.date_format(c, "M/d/yyyy"), F.lit("'"))
    elif isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        text = F.concat(F.lit("'"), F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("'"))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("null"))


def write_insert_dumps(df: DataFrame, table: str, path: str, columns: list[str] | None = None,
                       header: str | None = None) -> None:
    """Export ``df`` as one INSERT statement per line under the shop's table name.

    ``columns`` chooses (and orders) the columns written; the rest are left
    out of every statement. ``header`` lines (such as a ``USE`` line) are
    written ahead of the statements.
    """
    schema = SCHEMAS[table]
    kinds = {f.name: f.dataType for f in schema.fields}
    columns = columns or [f.name for f in schema.fields]
    dump = DUMP_NAMES.get(table, table)
    stmt = F.concat(F.lit(f"insert into {dump} ({', '.join(columns)}) values ("),
                    F.concat_ws(", ", *[_literal(c, kinds[c]) for c in columns]), F.lit(");"))
    lines = df.select(stmt.alias("value"))
    if header:
        lines = df.sparkSession.createDataFrame([(h,) for h in header.splitlines()],
                                                "value string").unionByName(lines)
    lines.write.text(path)
