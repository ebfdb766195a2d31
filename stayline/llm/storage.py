"""Intermediate results written once to the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stayline.session import run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    It is computed once however often it is used afterwards, and a lost
    executor costs only the reading of a file.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
