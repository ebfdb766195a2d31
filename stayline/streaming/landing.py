"""Land export rows continuously as deliveries arrive.

Each source table has a stream over its landing folder.  A micro-batch
replaces the rows of the files that it delivers, one partition a file, and
leaves all others alone, so the work follows what arrives.  The stream keeps
no state but its progress, and a batch that runs twice writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stayline.config import INGESTED_AT, SOURCE_FILE
from stayline.functions.dates import table_of_file
from stayline.operators.joins import bounded
from stayline.sources import sinks

FILE_KEY = "file_key"


def newest_deliveries(rows: DataFrame, landed: DataFrame | None) -> DataFrame:
    """Rows of each file's latest delivery, without files of which a later one has landed.

    The list of files is as short as the batch's, so the rows stay where they were read.
    """
    latest = rows.groupBy(SOURCE_FILE).agg(F.max(INGESTED_AT).alias(INGESTED_AT))
    if landed is not None:
        later = landed.groupBy(SOURCE_FILE).agg(F.max(INGESTED_AT).alias("landed_at"))
        latest = latest.join(later, SOURCE_FILE, "left").where(
            F.col("landed_at").isNull() | (F.col("landed_at") <= F.col(INGESTED_AT))).drop("landed_at")
    return rows.join(bounded(latest), [SOURCE_FILE, INGESTED_AT], "left_semi")


def start_landing(spark: SparkSession, landing: str, checkpoint: str, output: str, schema: StructType,
                  max_files_per_batch: int = 1000, available_now: bool = True) -> StreamingQuery:
    """Start one source table's stream from the Parquet files in ``landing`` to ``output``.

    A delivery is one file, and deliveries may arrive in any order.  With
    ``available_now`` the stream takes what is there and stops; otherwise it
    keeps looking for new files.
    """
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_batch).parquet(landing)

    def land(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn(FILE_KEY, F.sha2(F.col(SOURCE_FILE), 256))
        landed = sinks.read_if_exists(batch.sparkSession, output)
        if landed is not None:  # of what has landed, only the batch's own files are read
            files = [r[0] for r in keyed.select(FILE_KEY).distinct().collect()]  # max_files_per_batch at most
            landed = landed.where(F.col(FILE_KEY).isin(files))
        # A delivery arrives as one file, so its rows already lie in few tasks.
        sinks.overwrite_partitions(newest_deliveries(keyed, landed), output, [FILE_KEY], arranged=True)

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(land)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def landed_deliveries(landed: DataFrame) -> DataFrame:
    """Each landed file's table, time of delivery and number of rows."""
    return landed.groupBy(SOURCE_FILE, INGESTED_AT).agg(F.count(F.lit(1)).alias("row_count")).select(
        table_of_file(SOURCE_FILE).alias("table_name"), SOURCE_FILE, INGESTED_AT, "row_count")
