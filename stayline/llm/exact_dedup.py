"""Groups of rows with identical text, merged in stages that no frequent text can overload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                salts: int = 32) -> DataFrame:
    """One row per distinct text: sha256 (binary), keep_id (its largest id) and group_size.

    Rows are first combined within each task, then within (digest, salt)
    and at last over the salts, so a text that a third of all rows carry
    reaches the final stage as ``salts`` rows.  Both merges compare the
    full text beside its digest.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.unhex(F.sha2(text, 256)).alias("sha256"),
        F.pmod(F.xxhash64(id_col), F.lit(salts)).alias("salt"),
        text.alias("text"),
        F.col(id_col).alias("id"),
    )
    salted = rows.groupBy("sha256", "salt", "text").agg(
        F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    return (salted.groupBy("sha256", "text")
            .agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
            .select("sha256", "keep_id", "group_size"))


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row with the group of identical texts it belongs to and whether it stays.

    Null counts as the empty text.  The row with the largest id of a group
    stays; rows that repeat the same id share its decision, and in a group
    without any id all rows stay.  Returns id_col, keep_id, group_size,
    kept and text_sha256, dropped rows included; an empty table gives none.
    """
    # Only repeated texts need their group looked up; the rest are their own.
    groups = text_groups(docs, id_col, text_col).where("group_size > 1")
    rows = docs.select(
        F.col(id_col), F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("sha256"))
    keep_id = F.when(F.col("group_size").isNull(), F.col(id_col)).otherwise(F.col("keep_id"))
    return rows.join(groups, "sha256", "left").select(
        id_col,
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col(id_col).eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of identical texts, columns unchanged.

    It is the row with the largest id; of rows that repeat that id, or in a
    group without ids, any one stays.
    """
    groups = text_groups(docs, id_col, text_col).where("group_size > 1")
    rows = docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("id"),
        F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("sha256"))
    stays = F.col("group_size").isNull() | F.col("id").eqNullSafe(F.col("keep_id"))
    return rows.join(groups, "sha256", "left").where(stays).dropDuplicates(["sha256", "id"]).select("row.*")
