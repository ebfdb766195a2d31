"""Collocations: phrases whose words stand together more often than their parts would by chance.

All phrases are counted with suffix trees cut off at the longest phrase.
One tree over the collection would fit nowhere, so suffixes are dealt to
groups by the words they start with, each group small enough for one task,
and every group builds its part of the tree on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.llm.hashing import mix
from stayline.llm.storage import stored

BREAKS = b".,;:!?\n\x0b\x0c\r"  # no phrase crosses these
TO_WORDS = bytes.maketrans(BREAKS + b"\t", b"." * len(BREAKS) + b" ")
BREAK = b". "
FILTER_BITS = 24           # size of a word filter, whatever the collection's size
STEP_BYTES = 8 << 20       # text handled at once
GROUP_SUFFIXES = 400_000   # suffixes that a group holds on average, and a group's prefix at most


class Words:
    """The words of texts of one language in order, a break between texts and at punctuation."""

    def __init__(self, texts: list[str]):
        text = " . ".join(texts).encode().lower().translate(TO_WORDS).replace(b".", b" . ")
        self.data = b" ".join([b".", *text.split(), b".", b""])
        self.bytes = np.frombuffer(self.data, np.uint8)
        self.ends = np.flatnonzero(self.bytes == 32)
        self.starts = np.concatenate([[0], self.ends[:-1] + 1])
        offsets = np.concatenate([self.starts, self.ends[-1:] + 1]).astype(np.int32)
        words = pa.BinaryArray.from_buffers(
            pa.binary(), len(self.starts), [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]).dictionary_encode()
        self.codes = words.indices.to_numpy()
        self.distinct: list[bytes] = words.dictionary.to_pylist()  # each with the blank behind it


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """The words of each language in each run of texts that is small enough to hold."""
    for batch in batches:
        step = max(1, int(batch.num_rows * STEP_BYTES / (batch.nbytes + 1)))
        for start in range(0, batch.num_rows, step):
            rows = zip(*(c.to_pylist() for c in batch.slice(start, step).columns))
            for lang, texts in groupby(sorted(rows, key=itemgetter(0)), itemgetter(0)):
                yield lang, Words([text for _, text in texts])


def word_counts(texts: DataFrame) -> DataFrame:
    """(lang, word, n) for every word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in by_language(batches):
            n = np.bincount(words.codes, minlength=len(words.distinct))
            found = [(w[:-1].decode(), int(k)) for w, k in zip(words.distinct, n) if w != BREAK]
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(found), pa.string()), pa.array([w for w, _ in found], pa.string()),
                pa.array([k for _, k in found], pa.int64())], ["lang", "word", "n"])

    counts = texts.mapInArrow(count, "lang string, word string, n long")
    return counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def word_filter(words: DataFrame) -> np.ndarray:
    """A fixed-size table of bits that tells whether a word may be among ``words``; false alarms are possible."""
    bit = F.crc32(F.concat("lang", F.lit(" "), "word").cast("binary")).bitwiseAND((1 << FILTER_BITS) - 1)
    filled = (words.select(F.bitmap_bucket_number(bit).alias("part"), F.bitmap_bit_position(bit).alias("bit"))
              .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())  # 4 KB each, 513 at most
    bits = np.zeros((1 << FILTER_BITS) + (1 << 15), bool)
    for row in filled:
        # Bucket k holds the values from (k - 1) * 32,768 + 1 on; bucket 0 only 0 itself.
        found = np.flatnonzero(np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little"))
        first = (row["part"] - 1) * 32768 + 1
        bits[found + first if row["part"] > 0 else found] = True
    return bits[:1 << FILTER_BITS]


def suffixes(texts: DataFrame, frequent: np.ndarray, heavy: np.ndarray, groups: int, longest: int) -> DataFrame:
    """(part, lang, lines, size, depths, counts): from each word on up to ``longest`` words, one line a suffix.

    Only runs of frequent words count, as no frequent phrase has others.
    ``part`` is the group, which follows from the suffix's first words: up to
    the first one that isn't heavy, ``depths`` of them.  So all suffixes of a
    prefix meet in a group, and no prefix has more than the lightest of its
    words.  A row holds what one run of texts gives to one group, equal
    suffixes merged and similar ones side by side, so that the ``lines`` pack
    well; ``size`` is their length unpacked.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in by_language(batches):
            seed = crc32(lang.encode() + b" ")
            hashes = np.array([crc32(w[:-1], seed) for w in words.distinct], np.uint64)
            slot = (hashes & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
            is_break = np.array([w == BREAK for w in words.distinct])
            usable = (frequent[slot] & ~is_break)[words.codes]
            places = np.arange(len(usable))
            end_of_run = np.minimum.accumulate(np.where(usable, len(usable), places)[::-1])[::-1]
            size = np.minimum(end_of_run - places, longest)
            at = np.flatnonzero(size > 1)
            if not len(at):
                continue
            size = size[at]
            following = np.full((longest, len(at)), -1, np.int32)  # each suffix's words, -1 beyond its end
            for k in range(longest):
                following[k] = np.where(size > k, words.codes[np.minimum(at + k, len(usable) - 1)], -1)
            is_heavy, hashes = np.append(heavy[slot], False), np.append(mix(hashes), np.uint64(0))
            prefix = key = hashes[following[0]]
            near, depth, heavy_so_far = key >> np.uint64(48), np.ones(len(at), np.uint8), is_heavy[following[0]]
            for k in range(1, longest):
                prefix = mix(prefix + hashes[following[k]])
                key = np.where(heavy_so_far & (size > k), prefix, key)
                depth += heavy_so_far  # what ends before its prefix does belongs to a node of several groups
                heavy_so_far = heavy_so_far & is_heavy[following[k]]
                if k in (1, longest - 1):
                    near = near << np.uint64(14) | prefix >> np.uint64(50)
            part = (key % np.uint64(groups)).astype(np.int32)
            order = np.argsort((part.astype(np.uint64) << np.uint64(44)) | near)
            following, part = following[:, order], part[order]
            first = np.flatnonzero(np.append(True, (following[:, 1:] != following[:, :-1]).any(axis=0)))
            counts, chosen, part = np.diff(np.append(first, len(order))), order[first], part[first]

            start, length = words.starts[at[chosen]], words.ends[at[chosen] + size[chosen] - 1] + 1 - words.starts[at[chosen]]
            line_ends = np.cumsum(length)
            lines = words.bytes[np.repeat(start - line_ends + length, length) + np.arange(line_ends[-1])]
            lines[line_ends - 1] = 10
            rows = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            bounds = np.append(rows, len(part))

            text, offsets = lines.tobytes(), np.append(0, line_ends)[bounds].tolist()
            packed = [pa.compress(text[i:j], "zstd", asbytes=True) for i, j in zip(offsets, offsets[1:])]

            def split(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
                return pa.BinaryArray.from_buffers(pa.binary(), len(rows), [
                    None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])

            yield pa.RecordBatch.from_arrays([
                pa.array(part[rows]), pa.array([lang] * len(rows), pa.string()),
                pa.array(packed, pa.binary()), pa.array(np.diff(offsets).astype(np.int32)), split(depth[chosen], bounds),
                split(counts.astype(np.int32), 4 * bounds)], ["part", "lang", "lines", "size", "depths", "counts"])

    return texts.mapInArrow(cut, "part int, lang string, lines binary, size int, depths binary, counts binary")


def subtree_counts(lines: bytes, depth: np.ndarray, n: np.ndarray, least: int) -> list[tuple[bytes, int, int]]:
    """(phrase, number of words, occurrences) of the nodes of the suffixes' tree, from two words on.

    In sorted order the leaves below a node are neighbours, so its count is
    their total.  A node above the suffixes' prefixes goes on in other
    groups and is returned whatever its count, others from ``least`` on.
    """
    data = np.frombuffer(lines, np.uint8)
    ends = np.flatnonzero((data == 32) | (data == 10))
    words = pa.BinaryArray.from_buffers(pa.binary(), len(ends), [
        None, pa.py_buffer(np.append(0, ends + 1).astype(np.int32)), pa.py_buffer(lines.replace(b"\n", b" "))])
    words = words.dictionary_encode()
    after = np.flatnonzero(data[ends] == 10) + 1
    sizes = np.diff(after, prepend=0)
    codes = np.full((len(sizes), sizes.max()), -1, np.int32)
    codes[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(ends)) - np.repeat(after - sizes, sizes)] = words.indices
    order = np.lexsort(codes.T[::-1])
    codes, depth, n = codes[order], depth[order], n[order]
    distinct, nodes = words.dictionary.to_pylist(), []
    new = np.ones(len(codes), bool)
    new[1:] = codes[1:, 0] != codes[:-1, 0]
    for d in range(1, codes.shape[1]):
        new[1:] |= codes[1:, d] != codes[:-1, d]
        starts = np.flatnonzero(new)
        totals = np.add.reduceat(n, starts)
        told = (codes[starts, d] >= 0) & ((totals >= least) | (depth[starts] > d + 1))
        nodes += [(b"".join([distinct[c] for c in codes[i, :d + 1]])[:-1], d + 1, int(total))
                  for i, total in zip(starts[told], totals[told])]
    return nodes


def frequent_phrases(texts: DataFrame, counts: DataFrame, least: int, longest: int) -> DataFrame:
    """(lang, phrase, length, f) of all phrases of up to ``longest`` words that occur ``least`` times or more."""
    total = counts.agg(F.sum("n")).first()[0] or 0
    groups = int(total // GROUP_SUFFIXES) + 1
    frequent, heavy = (word_filter(counts.where(F.col("n") >= k)) for k in (least, GROUP_SUFFIXES))
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("length", pa.int32()), ("f", pa.int64())])

    def count(table: pa.Table) -> pa.Table:
        found = []
        for lang in pc.unique(table["lang"]).to_pylist():
            own = table.filter(pc.equal(table["lang"], lang))
            depths, counts = (b"".join(own[c].to_pylist()) for c in ("depths", "counts"))
            lines = b"".join(pa.decompress(packed, size, "zstd", asbytes=True) for packed, size in zip(
                own["lines"].to_pylist(), own["size"].to_pylist()))
            found += [(lang, phrase.decode(), length, f) for phrase, length, f in subtree_counts(
                lines, np.frombuffer(depths, np.uint8), np.frombuffer(counts, np.int32).astype(np.int64), least)]
        return pa.table([list(c) for c in zip(*found)] or [[], [], [], []], schema=schema)

    nodes = suffixes(texts, frequent, heavy, groups, longest).groupBy("part").applyInArrow(
        count, "lang string, phrase string, length int, f long")
    longer = nodes.groupBy("lang", "phrase", "length").agg(F.sum("f").alias("f"))
    words = counts.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("length"), F.col("n").alias("f"))
    return words.unionByName(longer).where(F.col("f") >= least)


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 100,
                 longest: int = 5, absorbed_pct: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts explain.

    Texts are cut at . , ; : ! ? and line ends, A-Z are lower-cased, and
    words are what blanks and tabs separate.  A phrase has 2 to ``longest``
    words and occurs ``least`` times or more; a is its count, and l and r are
    those of its two parts at the cut that explains it best.  score is
    1000 * a * n / (l * r), rounded down, n being the language's words.  A
    phrase is left out when a longer one holds it in ``absorbed_pct`` percent
    of its places.  Ties go to the more frequent phrase, then to spelling.

    Null texts count as empty and a null language as ``und``; repeated rows
    count each time.  An empty table, or one without frequent phrases, gives
    no rows.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    counts = stored(word_counts(texts), "word-counts")
    known = stored(frequent_phrases(texts, counts, least, longest), "frequent-phrases")
    phrases = known.where("length > 1")
    part = known.select("lang", F.col("phrase").alias("part"), F.col("f").alias("part_f"))

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', k)"),
                             "right": F.expr("substring_index(phrase, ' ', k - length)")})
    cuts = (cuts.join(part.withColumnsRenamed({"part": "left", "part_f": "l"}), ["lang", "left"])
            .join(part.withColumnsRenamed({"part": "right", "part_f": "r"}), ["lang", "right"])
            .join(counts.groupBy("lang").agg(F.sum("n").alias("n")), "lang"))
    wide = "CAST({} AS DECIMAL(19, 0))".format  # products may need more than 64 bits
    score = F.expr(f"CAST(({wide('1000 * f')} * {wide('n')}) DIV ({wide('l')} * {wide('r')}) AS LONG)")
    best = cuts.groupBy("lang", "phrase").agg(
        F.first("f").alias("a"), F.first("n").alias("n"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # A phrase that a much longer one absorbs is also absorbed by one that is a word longer.
    longer = phrases.where("length > 2").select("lang", "f", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', length - 1)"), F.expr("substring_index(phrase, ' ', 1 - length)"))).alias("phrase"))
    absorbed = longer.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    kept = best.join(absorbed, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed_pct * F.col("a")))
    return kept.select("lang", "phrase", "a", "n", "cut.l", "cut.r", "cut.score").selectExpr(
        "lang", "row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank",
        "phrase", "a", "l", "r", "n", "score").where(F.col("rank") <= top).withColumn("rank", F.col("rank").cast("long"))
