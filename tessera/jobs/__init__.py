"""Runners over a folder of Parquet tables: ``fn(spark, tables_dir) -> DataFrame``.

Each runner reads the tables it needs with their declared schemas and returns the lazy
result of one query; the whole-job runners also write their side outputs into a new
run folder under the session's shared checkpoint folder and return a result read back
from storage.
"""
