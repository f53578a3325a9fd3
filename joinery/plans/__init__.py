"""Jobs over a folder of shop tables.

Each job takes ``(spark, root)``, where ``root`` holds one Parquet file per
table, reads the tables it needs with their explicit schemas, runs the
operators and returns the result as a lazy DataFrame. Jobs that publish
tables write them under a fresh folder below the session's checkpoint folder
and return the written result read back.
"""
