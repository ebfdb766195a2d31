"""Warehouses over a handful of hand-written export rows."""

import datetime as dt

from stayline.config import SOURCE_COLUMNS
from stayline.plans.model import Warehouse
from stayline.sources.tables import Inputs

DELIVERED = dt.datetime(2025, 7, 1, 8, 0)


def warehouse_of(spark, first_period="2025_01", last_period="2025_06", **tables):
    """A warehouse of communities C001 and C002; each table is given as rows of its filled columns.

    A row may name its file's ``period``; the last one is the default.
    """
    inputs = Inputs(spark, "unused")
    inputs.override("communities", spark.createDataFrame(
        [("C001", "OR", "North"), ("C002", "WA", "South")], "community_id string, state string, region string"))
    files = [(f"b/{table}_{period}.csv", table, DELIVERED, 1, period, "h")
             for table in SOURCE_COLUMNS for period in (first_period, last_period)]
    inputs.override("export_files", spark.createDataFrame(
        files, "file_name string, table_name string, delivered_at timestamp, byte_size long, sha256 string, header string"))
    inputs.override("ingest_ledger", spark.createDataFrame(
        [], "file_name string, file_hash string, recorded_at timestamp"))
    for table, columns in SOURCE_COLUMNS.items():
        rows = [(*[row.get(c) for c in columns], f"b/{table}_{row.get('period', last_period)}.csv", DELIVERED)
                for row in tables.get(table, ())]
        schema = ", ".join(f"{c} string" for c in columns) + ", source_file string, ingested_at timestamp"
        inputs.override(table, spark.createDataFrame(rows, schema))
    return Warehouse(inputs)


def rows_by(df, *keys):
    """The rows of ``df`` as tuples of their other columns, by key."""
    rest = [c for c in df.columns if c not in keys]
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: tuple(r[c] for c in rest) for r in df.collect()}
