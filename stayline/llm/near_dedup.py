"""Near-duplicate documents by SuperMinHash signatures, banding, exact verification and grouping."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.llm.batches import map_texts
from stayline.llm.components import components
from stayline.llm.hashing import mix, substring_hashes
from stayline.llm.storage import stored

SLOTS = 127          # signature length, a prime, so that slot = a * rank + b runs through all slots
BAND_ROWS = 4        # 31 bands of 4: at a similarity of 0.8 one pair in ten million shares none
BANDS = SLOTS // BAND_ROWS
LEAST_ESTIMATE = 0.62  # five standard errors below 0.8
BLOCK = 2048         # documents compared with each other in one task, at most
BLOCK_SHINGLES = 1_000_000  # and word runs of these documents, so that long texts come in smaller blocks


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of ``width``-word runs, A-Z lower-cased; shorter texts are one run."""
    words = (text or "").encode().lower().split()  # on bytes: ASCII letters and ASCII white space only
    if not words:
        return np.empty(0, np.uint64)
    data = np.frombuffer(b" ".join(words), np.uint8)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(width, len(words))
    return np.unique(substring_hashes(data, starts[:len(words) - width + 1], ends[width - 1:]))


def super_minhash(elements: np.ndarray) -> np.ndarray:
    """Per slot the smallest (rank, random part) over the elements, packed in 64 bits.

    Every element visits all slots in an order of its own; its k-th slot is
    offered rank k.  Once all slots hold a rank, later visits can't lower
    any, so texts of usual length end after two or three ranks.
    """
    signature = np.full(SLOTS, np.iinfo(np.uint64).max, np.uint64)
    order = mix(elements + np.uint64(1))
    step = (order >> np.uint64(32)) % np.uint64(SLOTS - 1) + np.uint64(1)
    slot = (order & np.uint64(0xFFFFFFFF)) % np.uint64(SLOTS)
    for rank in range(SLOTS):
        part = mix(elements ^ np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) >> np.uint64(8)
        np.minimum.at(signature, slot.astype(np.int64), part | np.uint64(rank << 56))
        if int(signature.max()) >> 56 <= rank:
            break
        slot = (slot + step) % np.uint64(SLOTS)
    return signature


def _signed(values: np.ndarray) -> list[int]:
    return values.astype(np.uint64).view(np.int64).tolist()


def document_row(doc: int, text: str | None, width: int) -> tuple:
    """n_shingles, two sums that identify the set, band hashes and an 8-bit signature."""
    s = shingles(text, width)
    if not len(s):
        return doc, 0, 0, 0, [], b""
    signature = super_minhash(s)
    rows = signature[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS)
    bands = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_ROWS):
        bands = mix(bands + rows[:, i])
    identity = _signed(np.array([mix(s).sum(), mix(s ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum()]))
    return doc, len(s), *identity, _signed(bands), mix(signature).astype(np.uint8).tobytes()


def linked_groups(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """(id, id of its group) by exact similarity: each member takes up all it is linked with."""
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    parts = np.split(flat, np.cumsum(sizes)[:-1])
    marked = np.zeros(int(flat.max()) + 1, bool)
    rest, pairs = np.arange(len(ids)), []
    while len(rest):
        root, queue, rest = rest[0], [rest[0]], rest[1:]
        flat_rest = None
        while queue:
            x = queue.pop()
            pairs.append((int(ids[x]), int(ids[root])))
            if not len(rest):
                continue
            if flat_rest is None:
                flat_rest = np.concatenate([parts[i] for i in rest])
                offsets = np.concatenate([[0], np.cumsum(sizes[rest])[:-1]])
            marked[parts[x]] = True
            common = np.add.reduceat(marked[flat_rest], offsets, dtype=np.int64)
            marked[parts[x]] = False
            linked = 100 * common >= percent * (sizes[rest] + sizes[x] - common)
            if linked.any():
                queue.extend(rest[linked])
                rest, flat_rest = rest[~linked], None
    return pairs


def similar_by_signature(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Pairs (a, b) whose signatures agree in enough slots for a link to be possible."""
    both = (pairs.join(signatures.select(F.col("rep").alias("a"), F.col("sketch").alias("sketch_a")), "a")
            .join(signatures.select(F.col("rep").alias("b"), F.col("sketch").alias("sketch_b")), "b")
            .select("a", "b", "sketch_a", "sketch_b"))
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def keep(batches):
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, SLOTS) for i in (2, 3))
            near = (x == y).mean(axis=1) >= LEAST_ESTIMATE
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(near)), batch.column(1).filter(pa.array(near))], schema=schema)

    return both.mapInArrow(keep, "a long, b long")


def similar_in_bucket(ids: np.ndarray, sketches: np.ndarray) -> list[tuple[int, int]]:
    """Links (a, b) that connect all members whose signatures agree well enough, fewer than there are members."""
    rest, columns, links = np.arange(1, len(ids)), np.ascontiguousarray(sketches[1:].T), []
    queue = [0]
    while len(rest):
        if not queue:
            queue, rest, columns = [rest[0]], rest[1:], columns[:, 1:]
            continue
        x = queue.pop()
        near = (columns == sketches[x][:, None]).sum(axis=0, dtype=np.uint8) >= LEAST_ESTIMATE * SLOTS
        if near.any():
            links.extend((int(ids[x]), int(ids[y])) for y in rest[near])
            queue.extend(rest[near])
            rest, columns = rest[~near], np.ascontiguousarray(columns[:, ~near])
    return links


def in_blocks(members: DataFrame, group: str, node: str) -> DataFrame:
    """Rows (node, group, i, j) that bring any two members of a group together in some (group, i, j).

    Blocks hold ``BLOCK`` members on average at most and, where members have
    ``n_shingles``, so many that their texts stay small enough for a task.
    """
    needed = F.count(F.lit(1)) / BLOCK
    if "n_shingles" in members.columns:
        needed = F.greatest(needed, F.sum("n_shingles") / BLOCK_SHINGLES)
    blocks = members.groupBy(group).agg(F.ceil(needed).cast("int").alias("blocks"))
    return (members.join(blocks, group)
            .withColumn("own", F.pmod(F.xxhash64(node), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(node, group, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))


def similar_beside_pivots(members: DataFrame, found: DataFrame, signatures: DataFrame) -> DataFrame:
    """Similar pairs (a, b) in the buckets that ``found``, the components so far, leaves in several parts.

    Two documents can be close to each other and far from their bucket's
    pivot, so there all members are compared with each other.
    """
    parts = members.join(found.withColumnRenamed("node", "rep"), "rep", "left").select(
        "bucket", "rep", F.coalesce("component", "rep").alias("part"))
    several = parts.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    placed = in_blocks(members.select("bucket", "rep").join(several.select("bucket"), "bucket"), "bucket", "rep")
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(table: pa.Table) -> pa.Table:
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, SLOTS)
        links = similar_in_bucket(table.column("rep").to_numpy(), sketches)
        return pa.table([[a for a, _ in links], [b for _, b in links]], schema=schema)

    return placed.join(signatures.select("rep", "sketch"), "rep").groupBy("bucket", "i", "j").applyInArrow(
        compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """Every document that has an id with its shingle count, its group's smallest id and whether it is kept.

    Documents are linked when their sets of ``width``-word runs overlap in at
    least ``percent`` of their union, and groups are the connected
    components.  Texts without words, null included, are linked with nothing.

    Documents with equal sets are first taken together.  In each band
    bucket all members are paired with one of them, another in every band,
    so a bucket of n gives n pairs.  Where that leaves a bucket in several
    parts, as a passage that many documents share does, all its members are
    compared by signature.  Pairs that the signatures find similar enough
    make up neighbourhoods, in which every link is then confirmed or refuted
    on the full sets.  Buckets and neighbourhoods of more than 2,048
    documents are compared block by block, each pair of blocks in a task of
    its own.
    """
    sets = stored(map_texts(
        docs.where(F.col(id_col).isNotNull()), [F.col(id_col), F.col(text_col)],
        "doc long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary",
        lambda columns: (document_row(doc, text, width) for doc, text in zip(*columns))), "shingle-sets")
    same = ["n_shingles", "set_a", "set_b"]
    reps = stored(sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc").alias("rep")), "distinct-sets")
    distinct = sets.withColumnRenamed("doc", "rep").join(reps.select("rep"), "rep", "left_semi")

    # XOR with a value of the band is one to one, so the smallest result names another member in each band.
    buckets = distinct.select("rep", F.posexplode("bands").alias("band", "bucket")).select(
        "rep", "bucket", F.xxhash64("band").alias("turn"))
    pivots = (buckets.groupBy("bucket", "turn")
              .agg(F.min(F.col("rep").bitwiseXOR(F.col("turn"))).alias("p"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("bucket", "n", F.col("p").bitwiseXOR(F.col("turn")).alias("b")))
    shared = stored(buckets.drop("turn").join(pivots, "bucket"), "shared-buckets")
    pairs = (shared.where("rep <> b")
             .select(F.greatest("rep", "b").alias("a"), F.least("rep", "b").alias("b")).distinct())
    near = components(similar_by_signature(pairs, distinct))
    beside = similar_beside_pivots(shared.where("n > 2"), near, distinct)  # two members have met already
    near = components(near.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(beside))
    sized = near.join(distinct.select(F.col("rep").alias("node"), "n_shingles"), "node")
    placed = in_blocks(sized, "component", "node").withColumnRenamed("node", id_col)
    links_schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def confirm(table: pa.Table) -> pa.Table:
        ids = np.array(table.column("id").to_pylist(), np.int64)
        found = linked_groups(ids, [shingles(t.as_py(), width) for t in table.column("text")], percent)
        return pa.table([[a for a, _ in found], [b for _, b in found]], schema=links_schema)

    # Neighbourhoods grow with the collection, so they are never broadcast to the texts.
    texts = docs.select(F.col(id_col), F.col(text_col).alias("text")).join(placed.hint("merge"), id_col).select(
        F.col(id_col).alias("id"), "text", "component", "i", "j")
    links = texts.groupBy("component", "i", "j").applyInArrow(confirm, "a long, b long")
    groups = components(links)

    found = reps.join(groups.withColumnRenamed("node", "rep"), "rep", "left").select(
        *same, F.coalesce("component", "rep").alias("component_id"))
    component = F.coalesce("component_id", "doc")
    return sets.select("doc", *same).join(found, same, "left").select(
        F.col("doc").alias(id_col), "n_shingles", component.alias("component_id"),
        (F.col("doc") == component).alias("kept"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            **options) -> DataFrame:
    """``docs`` with the document of smallest id of each group, and all rows without an id."""
    dropped = near_duplicates(docs, id_col, text_col, **options).where("NOT kept").select(
        F.col(id_col).alias("dropped_id"))
    return docs.join(dropped, F.col(id_col) == F.col("dropped_id"), "left_anti")
