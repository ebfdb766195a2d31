"""Removal of long repeated strings, exact to the byte, by suffix arrays over content-defined shards.

Every window of 100 bytes names an anchor: the 32-byte string inside it with
the smallest hash.  Equal windows have equal anchors, so windows are
compared only within an anchor's shard, and an anchor that occurs once in
the collection needs no comparison.  A shard holds the stretches of text
around its anchors; its suffix array brings equal windows together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayline.llm.hashing import BASE, BYTE_VALUES, INVERSE, mix, powers, substring_hashes
from stayline.llm.suffix_array import shares_prefix, suffix_array

ANCHOR = 32
PIECE = 1 << 20             # window starts handled in one step
PART_BYTES = 8 << 20        # text per part; a part is handled by one task at a time
SHARDS_PER_PART = 8         # keeps a shard's suffix array near the processor's cache
FREQUENT = 50_000           # anchors found more often are sharded by whole windows
SPANS = pa.schema([("doc", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])


def pieces(docs: list[int], texts: list[bytes], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(bytes, doc of each text, its start in the bytes, its offset in the document), cut to bounded size.

    Longer documents are cut with ``width - 1`` bytes of overlap, so no window is lost.
    """
    held: list[tuple[int, int, bytes]] = []
    size = 0
    for doc, text in zip(docs, texts):
        for offset in range(0, max(len(text) - width + 1, 0), PIECE):
            held.append((doc, offset, text[offset:offset + PIECE + width - 1]))
            size += len(held[-1][2])
            if size >= PIECE:
                yield _joined(held)
                held, size = [], 0
    if held:
        yield _joined(held)


def _joined(held):
    lengths = np.array([len(t) for _, _, t in held])
    return (np.frombuffer(b"".join(t for _, _, t in held), np.uint8), np.array([d for d, _, _ in held], np.int64),
            np.append(0, np.cumsum(lengths)), np.array([o for _, o, _ in held], np.int64))


def stretches(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: (text number, first window, last window, anchor hash)."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * powers(INVERSE, len(data))[:len(data) - ANCHOR + 1])
    # The smallest hash, leftmost if equal: 40 bits of it above the position.
    place = np.uint64((1 << 24) - 1)
    least = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
    reach, span = width - ANCHOR + 1, 1
    while span < reach:
        shift = min(span, reach - span)
        least = np.minimum(least[:-shift], least[shift:])
        span += shift
    anchor = (least & place).astype(np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(anchor)]
    inside = np.arange(len(anchor)) + width <= bounds[text + 1]
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1]))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(anchor)) - 1
    keep = inside[first]
    first, last = first[keep], last[keep]
    return text[first], first, last, hashes[anchor[first]].view(np.int64)


def part_anchors(docs: list[int], texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The part's distinct anchors and how often each occurs."""
    found = [stretches(data, bounds, width)[3] for data, _, bounds, _ in pieces(docs, texts, width)]
    return np.unique(np.concatenate(found), return_counts=True) if found else (np.empty(0, np.int64),) * 2


def part_stretches(docs: list[int], texts: list[bytes], width: int, repeated: np.ndarray,
                   frequent: np.ndarray) -> Iterator[tuple]:
    """Rows (shard key, doc, start, end, bytes) of the stretches whose anchor occurs elsewhere.

    Only the first of equal stretches carries its bytes; the others are known repeats.
    """
    seen: dict[tuple[int, int], tuple[int, int]] = {}
    order = np.argsort(docs, kind="stable")
    for data, doc, bounds, offset in pieces([docs[i] for i in order], [texts[i] for i in order], width):
        text, first, last, anchor = stretches(data, bounds, width)
        hot = np.isin(anchor, frequent)
        wanted = np.isin(anchor, repeated) & ~hot
        single = [np.arange(a, b + 1) for a, b in zip(first[hot], last[hot])]
        counts = [len(s) for s in single]
        begin = np.concatenate([first[wanted], *single]).astype(np.int64)
        end = np.concatenate([last[wanted] + width, *[s + width for s in single]]).astype(np.int64)
        owner = np.concatenate([text[wanted], np.repeat(text[hot], counts)]).astype(np.int64)
        content = substring_hashes(data, begin, end).view(np.int64)
        key = np.concatenate([anchor[wanted], content[len(content) - sum(counts):]])
        start = begin - bounds[owner] + offset[owner]
        raw = data.tobytes()
        for k, d, s, a, b, c in zip(key.tolist(), doc[owner].tolist(), start.tolist(), begin.tolist(), end.tolist(),
                                    content.tolist()):
            known = seen.setdefault((c, b - a), (d, s)) != (d, s)
            # Known repeats only pass through, so they are spread by document.
            yield (d, d, s, s + b - a, None) if known else (k, d, s, s + b - a, raw[a:b])


def repeated_windows(doc: np.ndarray, start: np.ndarray, texts: list[bytes], width: int) -> tuple[np.ndarray, ...]:
    """(doc, start, end) of the bytes whose window also starts earlier, among the shard's stretches."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    # UTF-8 has no bytes above 0xF4, which leaves room for a separator and the end mark.
    data = np.frombuffer(b"\xff".join(texts) + b"\xfe", np.uint8) + np.uint8(2)
    begins = np.append(0, np.cumsum(lengths + 1)[:-1])
    counts = lengths - width + 1
    owner = np.repeat(np.arange(len(texts)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = begins[owner] + within
    order = suffix_array(data, width)
    number = np.full(len(data), -1, np.int64)
    number[starts] = np.arange(len(starts))
    same = np.zeros(len(data), bool)
    same[starts] = shares_prefix(data, order, starts, width)
    windows = number[order]
    classes = np.cumsum(~same[order])[windows >= 0]
    windows = windows[windows >= 0]
    place = np.empty(len(starts), np.int64)  # rank by (doc, start)
    place[np.lexsort((start[owner] + within, doc[owner]))] = np.arange(len(starts))
    heads = np.flatnonzero(np.append(True, classes[1:] != classes[:-1]))
    least = np.repeat(np.minimum.reduceat(place[windows], heads), np.diff(np.append(heads, len(windows))))
    later = np.zeros(len(starts) + 1, bool)
    later[windows] = place[windows] > least
    later = later[:-1]
    new = later & np.append(True, ~later[:-1] | (owner[1:] != owner[:-1]))
    end = later & np.append(~later[1:] | (owner[1:] != owner[:-1]), True)
    a, b = np.flatnonzero(new), np.flatnonzero(end)
    base = start[owner]
    return doc[owner[a]], (base + within)[a], (base + within)[b] + width


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with overlapping and touching ones joined."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], b))
        else:
            out.append((a, b))
    return out


def remove_repeated_substrings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 100,
                               frequent: int = FREQUENT, part_bytes: int = PART_BYTES) -> DataFrame:
    """Every document without the bytes covered by a ``width``-byte string that also starts earlier.

    Earlier means in a document of smaller id, or further left in the same.
    All strings are judged on the texts as given.  Returns id_col, n_bytes,
    n_removed, n_spans (maximal removed runs), kept (the remaining UTF-8
    bytes; a cut may split a character) and kept_sha256.  A null text counts
    as empty; rows without an id, and texts shorter than ``width``, lose
    nothing.  Ids are expected to be unique.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    n_parts = docs.agg(F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()[0] // part_bytes + 1
    parts = docs.select(F.col(id_col).cast("long").alias("doc"), text.alias("text"),
                        F.pmod(F.xxhash64(id_col), F.lit(n_parts)).alias("part"))

    def rows(table: pa.Table) -> tuple[list[int], list[bytes]]:
        table = table.filter(pa.compute.is_valid(table.column("doc")))
        return table.column("doc").to_pylist(), table.column("text").to_pylist()

    def anchors(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        found, counts = part_anchors(*rows(table), width)
        return pa.table({"part": np.full(len(found), part), "anchor": found, "n": counts})

    total = F.sum("n").over(Window.partitionBy("anchor"))
    repeated = (parts.groupBy("part").applyInArrow(anchors, "part long, anchor long, n long")
                .withColumn("n", total).where("n > 1"))
    stretch = pa.schema([("shard", pa.int64()), ("doc", pa.int64()), ("start", pa.int64()), ("end", pa.int64()),
                         ("bytes", pa.binary())])

    def select(table: pa.Table, wanted: pa.Table) -> pa.Table:
        anchor, n = wanted.column("anchor").to_numpy(), wanted.column("n").to_numpy()
        found = list(part_stretches(*rows(table), width, anchor, anchor[n > frequent])) if len(table) and len(anchor) else []
        columns = list(zip(*found)) or [[]] * 5
        columns[0] = np.array(columns[0], np.int64) % (n_parts * SHARDS_PER_PART)
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, stretch)], schema=stretch)

    chosen = parts.groupBy("part").cogroup(repeated.groupBy("part")).applyInArrow(
        select, "shard long, doc long, start long, end long, bytes binary")

    def compare(table: pa.Table) -> pa.Table:
        given = pa.compute.is_valid(table.column("bytes"))
        known = table.filter(pa.compute.invert(given)).select(["doc", "start", "end"])
        table = table.filter(given)
        if not len(table):
            return known.cast(SPANS)
        found = repeated_windows(table.column("doc").to_numpy(), table.column("start").to_numpy(),
                                 table.column("bytes").to_pylist(), width)
        return pa.concat_tables([known.cast(SPANS), pa.Table.from_arrays(list(map(pa.array, found)), schema=SPANS)])

    spans = chosen.groupBy("shard").applyInArrow(compare, "doc long, start long, end long").withColumn(
        "part", F.pmod(F.xxhash64("doc"), F.lit(n_parts)))

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        spans_of: dict[int, list[tuple[int, int]]] = {}
        for doc, a, b in zip(*(found.column(c).to_pylist() for c in ("doc", "start", "end"))):
            spans_of.setdefault(doc, []).append((a, b))
        out = []
        for doc, data in zip(table.column("doc").to_pylist(), table.column("text").to_pylist()):
            runs = merged(spans_of.get(doc, []))
            edges = [0, *[x for run in runs for x in run], len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append((doc, len(data), len(data) - len(kept), len(runs), kept, hashlib.sha256(kept).hexdigest()))
        columns = list(zip(*out)) or [[]] * 6
        return pa.table({n: pa.array(c, t) for (n, t), c in zip(result, columns)})

    result = [(id_col, pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
              ("kept", pa.binary()), ("kept_sha256", pa.string())]
    return parts.groupBy("part").cogroup(spans.groupBy("part")).applyInArrow(
        cut, f"{id_col} long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
