"""Each query with reference SQL gives the same rows in Spark and in DuckDB."""

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from stayline import catalog
from stayline.plans.sql import statements

STATEMENTS = statements()


def normal(value):
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def duck_rows(folder, sql):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(normal(v) for v in row) for row in rel.fetchall()]


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    cols, expected = duck_rows(folder, STATEMENTS[name])
    df = getattr(catalog, name)(spark, folder)
    assert df.columns == cols
    got = [tuple(normal(v) for v in row) for row in df.collect()]
    assert Counter(got) == Counter(expected)
