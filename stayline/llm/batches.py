"""Running a function on the rows of one column pair in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string


def map_texts(docs: DataFrame, columns: list, schema: str,
              function: Callable[[list[list]], Iterable[tuple]], bytes_per_step: int = 1 << 20) -> DataFrame:
    """Apply ``function`` to lists of the selected columns' values; it yields the output rows.

    The last column is the text and sets how many rows go into one step, so
    a run of long texts doesn't fill a worker's memory.
    """
    spark_schema: StructType = _parse_datatype_string(schema)
    arrow = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, int(batch.num_rows * bytes_per_step / (batch.nbytes + 1)))
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                rows = list(function([c.to_pylist() for c in part.columns]))
                out = zip(*rows) if rows else [[] for _ in arrow]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(values), f.type) for values, f in zip(out, arrow)], schema=arrow)

    return docs.select(*columns).mapInArrow(run, spark_schema)
