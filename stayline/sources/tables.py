"""Source tables as delivered, and the rows each file currently contributes.

A source table holds every delivery of every export file: each row carries
``source_file`` and ``ingested_at``.  A file delivered twice (a revision)
has two sets of rows; only the set with the latest ``ingested_at`` is the
file's current content, the *landed* rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.config import INGESTED_AT, SOURCE_COLUMNS, SOURCE_FILE
from stayline.functions.text import ident, null_tokens_sql
from stayline.operators.joins import bounded

METADATA_TABLES = ("communities", "export_files", "ingest_ledger", "access_requests")


@dataclass
class Inputs:
    """The warehouse's input tables, read lazily from one folder of Parquet files."""

    spark: SparkSession
    folder: str
    _frames: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "folder"):
            raise AttributeError(name)
        if name in SOURCE_COLUMNS or name in METADATA_TABLES:
            return self.table(name)
        raise AttributeError(name)

    def override(self, name: str, frame: DataFrame) -> None:
        """Use ``frame`` in place of the stored table ``name``."""
        self._frames[name] = frame


def with_columns_of(df: DataFrame, columns) -> DataFrame:
    """Project ``columns`` plus lineage, adding a NULL string column for any a file lacked."""
    present = set(df.columns)
    cols = [ident(c) if c in present else f"CAST(NULL AS STRING) AS {ident(c)}" for c in columns]
    return df.selectExpr(*cols, SOURCE_FILE, INGESTED_AT)


def current_deliveries(df: DataFrame) -> DataFrame:
    """One row per source file: its latest ``ingested_at``.

    Its size is the number of delivered files, not rows.
    """
    return df.groupBy(SOURCE_FILE).agg(F.max(INGESTED_AT).alias(INGESTED_AT))


def all_columns(df: DataFrame, table: str) -> list[str]:
    """The table's known business columns, then any others its exports have brought."""
    known = SOURCE_COLUMNS[table]
    return [*known, *(c for c in df.columns if c not in known and c not in (SOURCE_FILE, INGESTED_AT))]


def current_rows(df: DataFrame, table: str, columns=None) -> DataFrame:
    """Rows of each file's latest delivery, values as exported.

    The per-file maximum is a partial aggregate with one row per delivered
    file, broadcast back to the rows, so a file holding most rows is never
    shuffled into a single task.
    """
    columns = columns or SOURCE_COLUMNS[table]
    rows = with_columns_of(df, columns)
    latest = bounded(current_deliveries(rows))
    return rows.join(latest, [SOURCE_FILE, INGESTED_AT], "left_semi").select(
        *[ident(c) for c in columns], SOURCE_FILE, INGESTED_AT)


def without_null_tokens(df: DataFrame, columns) -> DataFrame:
    """The exports' null tokens as NULL in all business ``columns``; other columns follow unchanged."""
    rest = [ident(c) for c in df.columns if c not in columns]
    return df.selectExpr(*[f"{null_tokens_sql(c)} AS {ident(c)}" for c in columns], *rest)


def landed_rows(df: DataFrame, table: str, columns=None) -> DataFrame:
    """``current_rows`` with the exports' null tokens as NULL in all business columns."""
    columns = columns or SOURCE_COLUMNS[table]
    return without_null_tokens(current_rows(df, table, columns), columns)


def rows_of_deliveries(df: DataFrame, table: str, deliveries: DataFrame, columns=None) -> DataFrame:
    """Rows of the listed ``deliveries`` (file_name, delivered_at and what else they tell), null tokens as NULL."""
    columns = columns or SOURCE_COLUMNS[table]
    listed = deliveries.withColumns({
        SOURCE_FILE: F.col("file_name"), INGESTED_AT: F.col("delivered_at").cast(df.schema[INGESTED_AT].dataType),
    }).drop("file_name", "delivered_at")
    return without_null_tokens(with_columns_of(df, columns).join(listed, [SOURCE_FILE, INGESTED_AT]), columns)
