"""Phrases whose words occur together more often than chance: collocations by language.

Every word begins one window of up to five words. Only these longest windows are counted, padded
with empty words where a piece of text ends early, and a ROLLUP over the word columns then sums up
their prefixes: as each occurrence of a phrase begins exactly one window, the sums are the
frequencies of all shorter phrases too, and the sum over a language is its number of words.

No frequent phrase holds a rare pair of adjacent words, so windows end before such a pair. A first
pass over the texts counts the pairs and marks the frequent ones in a bit map of fixed size. A rare
pair that shares a bit with a frequent one only makes some windows longer than needed; the
frequencies of frequent phrases are exact in any case.

Texts are split at ``.,;:!?`` and line ends into pieces and these at spaces and tabs into words; A-Z
is put in lower case. Null texts count as empty, null languages as ``und``. Repeated rows count each
time, an empty table gives an empty result, and other columns are ignored, whatever their names.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import by_range, hashed_words, in_chunks, mixed, packed, partitions, shingle_hashes, stored, unpacked

MAX_WORDS, MIN_COUNT, TOP = 5, 100, 2000
#: Bits of the map of frequent pairs.
MAP_BITS = 27
CHUNK_CHARS = 3 << 20
WORD_COLUMNS = [f"w{i + 1}" for i in range(MAX_WORDS)]

#: A byte that no text in UTF-8 holds stands for the end of a piece.
_END = b"\xff"
_TO_LINES = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)


class _Words:
    """The words of some texts in order, with an end after each piece."""

    def __init__(self, texts: list[str | None], langs: list[str]):
        data = [t.encode("utf-8", "replace").lower().translate(_TO_LINES).replace(b"\n", b" " + _END + b" ") + b" " + _END
                for t in ((t or "") for t in texts)]
        self.data = data
        hashes, lengths = hashed_words(data)
        self.is_end = hashes == hashed_words([_END])[0][0]
        self.langs, lang = np.unique(np.array(langs, object), return_inverse=True)
        self.lang = np.repeat(lang, lengths)
        #: Words of different languages are different words.
        salts = mixed(np.array([zlib.crc32(name.encode("utf-8", "replace")) for name in self.langs], np.uint64))
        self.hashes = hashes ^ salts[self.lang]
        #: Hashes of adjacent words; valid where neither is an end.
        self.pairs = shingle_hashes(self.hashes, 2)
        self.joined = ~(self.is_end[:-1] | self.is_end[1:])

    def texts(self) -> np.ndarray:
        return np.array(b"\n".join(self.data).split(), object)


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[_Words]:
    for batch in batches:
        texts, langs = [t or "" for t in batch["text"]], batch["lang"].tolist()
        for own in in_chunks(texts, CHUNK_CHARS):
            yield _Words(texts[own], langs[own])


def _pair_counts(ranges: int):
    """Each chunk's distinct pairs with their counts, by range of hashes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words in _chunks(batches):
            pairs, counts = np.unique(words.pairs[words.joined], return_counts=True)
            out, at = [], 0
            for r, part in by_range(pairs, ranges):
                out.append((r, packed(part), counts[at : at + len(part)].astype(np.uint32).tobytes()))
                at += len(part)
            yield pd.DataFrame(out, columns=["range", "pairs", "counts"])

    return run


def _frequent_bits(min_count: int):
    """The bytes of the bit map that one range of pairs sets, and where they start."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        pairs, at = np.unique(np.concatenate([unpacked(p) for p in group["pairs"]]), return_inverse=True)
        counts = np.bincount(at, weights=np.concatenate([np.frombuffer(c, np.uint32) for c in group["counts"]]))
        bits = np.unique(pairs[counts >= min_count] >> np.uint64(64 - MAP_BITS)).astype(np.int64)
        if not len(bits):
            return pd.DataFrame({"start": [], "bits": []})
        start = bits[0] // 8
        flags = np.zeros((bits[-1] // 8 - start + 1) * 8, bool)
        flags[bits - start * 8] = True
        return pd.DataFrame({"start": [start], "bits": [np.packbits(flags).tobytes()]})

    return run


def _frequent_pairs(docs: DataFrame, min_count: int) -> np.ndarray:
    """A map of ``2 ** MAP_BITS`` bits, set where a pair of words is frequent."""
    ranges = 4 * partitions(docs.sparkSession)
    found = (docs.mapInPandas(_pair_counts(ranges), "range int, pairs binary, counts binary")
             .groupBy("range").applyInPandas(_frequent_bits(min_count), "start long, bits binary"))
    bit_map = np.zeros(1 << MAP_BITS >> 3, np.uint8)
    for row in found.collect():  # together about the size of the map
        bit_map[row["start"] : row["start"] + len(row["bits"])] |= np.frombuffer(row["bits"], np.uint8)
    return bit_map


def _windows(bit_map):
    """Each chunk's distinct longest windows with their counts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = bit_map.value
        for words in _chunks(batches):
            place = (words.pairs >> np.uint64(64 - MAP_BITS)).astype(np.int64)
            goes_on = np.append(words.joined & (bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1 > 0), False)
            word, text = np.unique(words.hashes, return_inverse=True)[1], words.texts()
            at = np.flatnonzero(~words.is_end)
            window = word[at]  # windows with the same words so far have the same number
            for size in range(1, MAX_WORDS + 1):
                longer = goes_on[at + size - 1] if size < MAX_WORDS else np.zeros(len(at), bool)
                _, first, times = np.unique(window[~longer], return_index=True, return_counts=True)
                start = at[~longer][first]
                yield pd.DataFrame({"lang": words.langs[words.lang[start]]}
                                   | {c: [w.decode("utf-8", "replace") for w in text[start + i]] if i < size else "" for i, c in enumerate(WORD_COLUMNS)}
                                   | {"n": times})
                at = at[longer]
                if not len(at):
                    break
                window = np.unique(window[longer] << 32 | word[at + size], return_inverse=True)[1]

    return run


def frequent_phrases(docs: DataFrame, lang: str = "lang", text: str = "text", min_count: int = MIN_COUNT) -> DataFrame:
    """Exact frequencies of all phrases of up to five words that occur at least ``min_count`` times.

    One row per language and phrase: ``lang``, ``words`` (an array) and ``f``. The row without words
    has the number of words of the language, however few.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    bit_map = docs.sparkSession.sparkContext.broadcast(_frequent_pairs(texts, min_count))
    kinds = ", ".join(f"{c} string" for c in WORD_COLUMNS)
    longest = texts.mapInPandas(_windows(bit_map), f"lang string, {kinds}, n long").groupBy("lang", *WORD_COLUMNS).agg(F.sum("n").alias("n"))
    sums = longest.rollup("lang", *WORD_COLUMNS).agg(F.sum("n").alias("f"), F.grouping_id().alias("left_out"))
    # Columns that a sum leaves out are null; padding is an empty word and ends no phrase.
    words = F.array_compact(F.array(*WORD_COLUMNS))
    return (sums.where("lang is not null").select("lang", words.alias("words"), "f")
            .where((F.size("words") == 0) | (F.col("f") >= min_count) & (F.element_at("words", -1) != "")))


def collocations(docs: DataFrame, lang: str = "lang", text: str = "text", min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` collocations of each language, best first, among phrases of two to five words.

    A phrase of frequency ``a`` is cut in two parts of frequencies ``l`` and ``r``; with ``n`` words
    in the language the score is ``1000 * a * n / (l * r)`` without its fraction. The cut with the
    lowest score counts, the earliest of equal ones. A phrase that never occurs outside a longer one
    is left out. Ties in score go to the more frequent phrase, then by the bytes of the text.
    """
    found = stored(frequent_phrases(docs, lang, text, min_count), "frequent-phrases")
    phrases = found.where(F.size("words") > 0)
    total = found.where(F.size("words") == 0).select("lang", F.col("f").alias("n"))
    long = phrases.where(F.size("words") > 1).select("lang", "words", F.col("f").alias("a"))
    # A longer phrase with the same frequency has parts in between, each one word shorter, that share it.
    inner = lambda first: F.slice("words", F.lit(first), F.size("words") - 1)
    inside = (long.where(F.size("words") > 2)
              .select("lang", "a", F.explode(F.array(inner(1), inner(2))).alias("words")).distinct())
    kept = long.join(inside, ["lang", "words", "a"], "left_anti")
    cuts = kept.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    part = lambda name: phrases.select("lang", F.col("words").alias(f"{name}_words"), F.col("f").alias(name))
    cuts = (cuts.withColumns({"l_words": F.slice("words", F.lit(1), F.col("k")), "r_words": F.slice("words", F.col("k") + 1, F.size("words"))})
            .join(part("l"), ["lang", "l_words"]).join(part("r"), ["lang", "r_words"]).join(total, "lang"))
    # Products of three counts pass 64 bits.
    score = F.expr("(1000 * cast(a as decimal(17,0)) * cast(n as decimal(17,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    best = (cuts.withColumn("score", score).groupBy("lang", "words", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
