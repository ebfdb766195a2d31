"""Byte-pair encoding with a SentencePiece model, by a table of each prefix's last token.

Of every prefix of a text exactly one token can be the last: the longest
piece ending there that may follow the last token of the prefix before it.
Two neighbours are allowed if encoding just the two together gives them
back.  Walking backwards from the end of the finished table reads off the
whole encoding, in time linear in the text.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stayline.llm.batches import map_texts

SPACE = "▁"  # how pieces write a blank
CACHED_WORDS, CACHED_PAIRS = 60_000, 300_000  # together about 50 MB a worker
NO_PIECE = -1
# Ways to cut a text, finest first: at blanks and between letters and other characters,
# at blanks only, or not at all.
WORD_PATTERNS = (
    f"{SPACE}*[^\\W\\d_²]+|{SPACE}*(?:(?!{SPACE})[\\W\\d_²])+|{SPACE}+",
    f"{SPACE}*[^{SPACE}]+|{SPACE}+",
    "(?s:.+)",
)


class PrefixEncoder:
    """Encodes texts as the model's own library does; one instance per worker process."""

    def __init__(self, model_file: str):
        self.model = SentencePieceProcessor(model_file=model_file)
        m = self.model
        self.pieces = {m.id_to_piece(i): i for i in range(len(m))
                       if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))}
        self.score = {p: m.get_score(i) for p, i in self.pieces.items()}
        self.text_of = {i: p for p, i in self.pieces.items()}
        self.byte_ids = [m.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.matches = ahocorasick.Automaton()
        for piece, i in self.pieces.items():
            self.matches.add_word(piece, (len(piece), i))
        self.matches.make_automaton()
        # Tokens can't cross a place that no piece spans, so texts are encoded in the units between.
        self.words = next(p for p in map(re.compile, WORD_PATTERNS) if all(map(p.fullmatch, self.pieces)))
        self.cache: dict[str, list[int]] = {}
        self.fits: dict[int, bool] = {}

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text, by merging the best-scored pair, leftmost first, until none is left."""
        parts, score = list(text), self.score.get
        scores = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > -np.inf:
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = score(parts[i - 1] + parts[i], -np.inf)
            if i < len(scores):
                scores[i] = score(parts[i] + parts[i + 1], -np.inf)
        return parts

    def may_follow(self, left: int, right: int) -> bool:
        """Whether ``right`` may come straight after ``left``."""
        a, b = self.text_of[left], self.text_of[right]
        if len(self.fits) >= CACHED_PAIRS:
            self.fits.clear()
        fits = self.fits[left << 32 | right] = self.merge(a + b) == [a, b]
        return fits

    def encode_word(self, word: str) -> list[int]:
        """Token ids of a text between word boundaries."""
        last, length = [NO_PIECE] * len(word), [1] * len(word)
        known = self.fits.get
        for end, (n, piece) in self.matches.iter(word):  # by end, the longest piece first
            if last[end] != NO_PIECE:
                continue
            before = last[end - n] if end >= n else NO_PIECE
            if before != NO_PIECE:
                fits = known(before << 32 | piece)
                if not (self.may_follow(before, piece) if fits is None else fits):
                    continue
            last[end], length[end] = piece, n
        ids, end = [], len(word) - 1
        while end >= 0:
            if last[end] == NO_PIECE:  # a character outside the vocabulary: its UTF-8 bytes
                ids.extend(self.byte_ids[b] for b in reversed(word[end].encode()))
            else:
                ids.append(last[end])
            end -= length[end]
        ids.reverse()
        return ids

    def encode(self, text: str) -> list[int]:
        """Begin id, the text's tokens, end id."""
        ids, cache = [self.model.bos_id()], self.cache
        for word in self.words.findall(self.model.normalize(text)):
            known = cache.get(word)
            if known is None:
                known = self.encode_word(word)
                if len(word) < 40:
                    if len(cache) >= CACHED_WORDS:
                        cache.clear()
                    cache[word] = known
            ids += known
        ids.append(self.model.eos_id())
        return ids

    def decode(self, ids: list[int]) -> str:
        return self.model.decode(ids)


@lru_cache(maxsize=1)
def encoder(model_file: str) -> PrefixEncoder:
    """The worker's encoder, built from the model file on first use."""
    return PrefixEncoder(model_file)


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Each document's token ids and the text they decode to; null counts as empty."""
    def rows(columns):
        enc = encoder(model_file)
        for doc, text in zip(*columns):
            ids = enc.encode(text or "")
            yield doc, ids, enc.decode(ids)

    return map_texts(docs, [F.col(id_col), F.col(text_col)],
                     f"{id_col} long, ids array<int>, decoded string", rows)


def token_digests(docs: DataFrame, model_file: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the decoded text.

    Ids are hashed as little-endian unsigned 32-bit integers, the decoded
    text as UTF-8.  Null counts as empty: just the begin and end ids.
    """
    def rows(columns):
        enc = encoder(model_file)
        for doc, text in zip(*columns):
            ids = enc.encode(text or "")
            yield doc, len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(enc.decode(ids).encode())

    return map_texts(docs, [F.col(id_col), F.col(text_col)],
                     f"{id_col} long, n_tokens long, ids_sha256 string, decoded_sha256 string", rows)
