"""Remove passages that repeat text of an earlier document, found with FM-indexes.

A window is 13 consecutive words. Every word covered by a window that also starts in a document
with a smaller id is removed. Windows are dealt to shards by their anchor, the smallest hash of
the five-word sequences in them, so equal windows meet in one shard and none is looked up twice:

1. Anchors are counted, and those that occur in several documents are marked in a bit map of
   fixed size. Two anchors may share a bit, which only sends more text, never less.
2. Runs of windows with the same marked anchor travel to its shard as segments. Of equal segments
   a task sends the first document's; the others are settled at once.
3. Each shard builds an FM-index of its distinct segments (suffix order over 16 words, wavelet
   matrix over the Burrows-Wheeler transform). Backward search gives the range of suffixes that
   start with a window, and so the smallest id that holds it.

Words are runs of anything but ASCII white space, unchanged. Null texts count as empty; a null id
counts as larger than all others. Rows with equal ids never remove each other's words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import by_range, hashed_words, in_chunks, mixed, packed, partitions, shingle_hashes, stored, unpacked

WINDOW = 13
ANCHOR = 5
#: Bits of the map of repeated anchors, 16 MB.
MAP_BITS = 27
CHUNK_CHARS = 4 << 20
NO_ID = 2**63 - 1


def windows(texts: list[bytes]):
    """For each part of the texts: word hashes, first text, text and position of each window, and its anchor."""
    for part in in_chunks(texts):
        words, lengths = hashed_words(texts[part])
        n = len(words) - WINDOW + 1
        if n <= 0:
            continue
        text = np.repeat(np.arange(part.start, part.stop), lengths)
        sequences = shingle_hashes(words, ANCHOR)
        anchor = np.minimum.reduce([sequences[j : j + n] for j in range(WINDOW - ANCHOR + 1)])
        inside = np.flatnonzero(text[:n] == text[WINDOW - 1 :])
        start = (np.cumsum(lengths) - lengths)[text[inside] - part.start]
        yield words, text[inside], inside, inside - start, mixed(anchor[inside])


def _send_anchors(ranges: int):
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for own in in_chunks(texts, CHUNK_CHARS, 0xFFFF):
                found = [(a & np.uint64(2**64 - 2**16)) | t.astype(np.uint64) for _, t, _, _, a in windows([t.encode("utf-8", "replace") for t in texts[own]])]
                out = by_range(np.unique(np.concatenate([np.zeros(0, np.uint64), *found])), ranges)
                yield pd.DataFrame([(r, packed(v)) for r, v in out], columns=["range", "anchors"])

    return send


def _marked(group: pd.DataFrame) -> pd.DataFrame:
    """The part of the bit map with this range's anchors that several documents hold."""
    found = np.sort(np.concatenate([unpacked(a) >> np.uint64(16) for a in group["anchors"]]))
    bits = np.unique(found[1:][found[1:] == found[:-1]] >> np.uint64(48 - MAP_BITS)).astype(np.int64)
    first = int(bits[0]) // 8 if len(bits) else 0
    part = np.zeros((int(bits[-1]) // 8 - first + 1) * 8 if len(bits) else 0, bool)
    part[bits - first * 8] = True
    return pd.DataFrame({"first": [first], "bits": [np.packbits(part).tobytes()]})


def repeated_anchors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """A map of ``2 ** MAP_BITS`` bits; set bits may belong to anchors of several documents."""
    sent = docs.select(F.col(text).alias("text")).mapInPandas(_send_anchors(partitions(docs.sparkSession)), "range int, anchors binary")
    marks = np.zeros(2**MAP_BITS // 8, np.uint8)
    for r in sent.groupBy("range").applyInPandas(_marked, "first long, bits binary").toLocalIterator():
        part = np.frombuffer(r.bits, np.uint8)
        marks[r.first : r.first + len(part)] |= part
    return marks


_SEGMENTS = "range int, words binary, segments binary, settled boolean, ids array<long>, texts array<long>, starts array<int>, counts array<int>"


def _send_segments(ranges: int, marks: np.ndarray):
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids, keys = [t or "" for t in batch["text"]], batch["id"].to_numpy(np.int64), batch["key"].to_numpy(np.int64)
            for own in in_chunks(texts, CHUNK_CHARS):
                for words, text, at, position, anchor in windows([t.encode("utf-8", "replace") for t in texts[own]]):
                    bit = (anchor >> np.uint64(64 - MAP_BITS)).astype(np.int64)
                    hit = np.flatnonzero((marks[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1)
                    if not len(hit):
                        continue
                    text, at, position, anchor = text[hit] + own.start, at[hit], position[hit], anchor[hit]
                    new = np.flatnonzero(np.concatenate(([True], (np.diff(at) != 1) | (anchor[1:] != anchor[:-1]) | (np.diff(text) != 0))))
                    # A run may hold more windows than an anchor has places when its words repeat; cut it there.
                    count = np.diff(new, append=len(at))
                    step = WINDOW - ANCHOR + 1
                    new = np.concatenate([np.arange(a, a + n, step) for a, n in zip(new[count > step], count[count > step])] + [new[count <= step]])
                    new.sort()
                    count = np.diff(new, append=len(at))
                    whole = shingle_hashes(words, WINDOW)
                    name = mixed(whole[at[new]] ^ (whole[at[new + count - 1]] * np.uint64(3)) ^ count.astype(np.uint64))
                    owner = ids[text[new]]
                    order = np.lexsort((owner, name))
                    head = np.concatenate(([True], np.diff(name[order]) != 0))
                    smallest = owner[order][np.flatnonzero(head)[np.cumsum(head) - 1]]
                    sent = order[owner[order] == smallest]
                    settled = order[owner[order] > smallest]
                    sent = sent[np.argsort(anchor[new[sent]], kind="stable")]
                    out = [(0, None, None, True, owner[settled], keys[text[new[settled]]], position[new[settled]], count[settled])]
                    done = 0
                    for r, part in by_range(anchor[new[sent]], ranges):
                        s = sent[done : done + len(part)]
                        done += len(part)
                        length = count[s] + WINDOW - 1
                        index = np.repeat(at[new[s]] - (np.cumsum(length) - length), length) + np.arange(length.sum())
                        out.append((r, (words[index] >> np.uint64(32)).astype(np.uint32).tobytes(), name[s].tobytes(), False, owner[s], keys[text[new[s]]], position[new[s]], count[s]))
                    yield pd.DataFrame(out, columns=["range", "words", "segments", "settled", "ids", "texts", "starts", "counts"])

    return send


class FMIndex:
    """Backward search for up to 15 symbols in a text of positive integers with 0 between its parts."""

    def __init__(self, text: np.ndarray):
        n = len(text)
        rank = text.astype(np.int64)
        for ahead in (1, 2, 4, 8):  # order suffixes by their first 16 symbols
            rank = np.unique(rank * (n + 1 + int(text.max(initial=0))) + np.concatenate([rank[ahead:] + 1, np.zeros(min(ahead, n), np.int64)]), return_inverse=True)[1]
        self.order = np.argsort(rank, kind="stable")
        last = text[self.order - 1]
        self.levels = range(max(int(text.max(initial=0)).bit_length(), 1) - 1, -1, -1)
        self.bits, self.ones, self.zeros = [], [], []
        for level in self.levels:
            bit = ((last >> level) & 1).astype(np.uint8)
            words = np.packbits(np.concatenate([bit, np.zeros(64 + -n % 64, np.uint8)]), bitorder="little").view(np.uint64)
            self.bits.append(words)
            self.ones.append(np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64))))
            self.zeros.append(n - int(bit.sum()))
            last = np.concatenate([last[bit == 0], last[bit == 1]])
        symbols = np.arange(int(text.max(initial=0)) + 1)
        self.first = np.searchsorted(np.sort(text), symbols)
        self.base = self._descend(symbols, np.zeros(len(symbols), np.int64))

    def _descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for level, bits, ones, zeros in zip(self.levels, self.bits, self.ones, self.zeros):
            block = place >> 6
            below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
            rank = ones[block] + np.bitwise_count(bits[block] & below)
            place = np.where((symbol >> level) & 1, zeros + rank, place - rank)
        return place

    def extend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Bounds of the suffix ranges after putting a symbol in front."""
        return self.first[symbol] + self._descend(symbol, place) - self.base[symbol]

    def search(self, patterns: Iterator[np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of ``n`` patterns, whose symbols come from the last to the first."""
        low, high = np.zeros(n, np.int64), np.full(n, len(self.order), np.int64)
        for symbol in patterns:
            low, high = self.extend(symbol, low), self.extend(symbol, high)
        return low, high


def _repeats(group: pd.DataFrame) -> pd.DataFrame:
    """Runs of windows of one shard's segments that a smaller id holds too."""
    group = group[~group["settled"]]
    if not len(group):
        return pd.DataFrame(columns=["id", "key", "start", "count"])
    join = lambda c, kind: np.concatenate([np.asarray(x, kind) for x in group[c]])
    words = np.frombuffer(b"".join(group["words"]), np.uint32)
    name = np.frombuffer(b"".join(group["segments"]), np.uint64)
    ids, keys, starts, counts = (join(c, np.int64) for c in ("ids", "texts", "starts", "counts"))
    length = counts + WINDOW - 1
    begin = np.cumsum(length) - length
    order = np.lexsort((ids, name))
    head = np.concatenate(([True], np.diff(name[order]) != 0))
    unique, which = order[head], np.empty(len(order), np.int64)
    which[order] = np.cumsum(head) - 1
    # The distinct segments one after another, 0 behind each, held by their smallest id.
    size = length[unique] + 1
    first = np.cumsum(size) - size
    text = np.zeros(size.sum(), np.int64)
    filled = np.repeat(first, length[unique]) + _steps(length[unique])
    text[filled] = np.unique(words[np.repeat(begin[unique], length[unique]) + _steps(length[unique])], return_inverse=True)[1] + 1
    index = FMIndex(text)
    windows_of = counts[unique]
    at = np.repeat(first, windows_of) + _steps(windows_of)
    low, high = index.search((text[at + j] for j in range(WINDOW - 1, -1, -1)), len(at))
    # Ranges of different windows don't overlap, so the smallest ids take one pass.
    low, place, again = np.unique(low, return_index=True, return_inverse=True)
    holder = np.append(np.repeat(ids[unique], size)[index.order], NO_ID)
    smallest = np.minimum.reduceat(holder, np.column_stack([low, high[place]]).ravel())[::2][again]
    # Back to the segments that were sent, each with its own id.
    offset = np.cumsum(windows_of) - windows_of
    step = _steps(counts)
    repeat = smallest[np.repeat(offset[which], counts) + step] < np.repeat(ids, counts)
    owner, step = np.repeat(np.arange(len(ids)), counts)[repeat], step[repeat]
    new = np.flatnonzero(np.concatenate(([True], (np.diff(owner) != 0) | (np.diff(step) != 1)))) if len(owner) else np.zeros(0, int)
    return pd.DataFrame({"id": ids[owner[new]], "key": keys[owner[new]], "start": starts[owner[new]] + step[new], "count": np.diff(new, append=len(owner))})


def _steps(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... for each length, one after another."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def keep_first(text: str | None, runs) -> tuple[bytes, int, int]:
    """What is left of a text without the words of some runs (first window, windows), its words and those removed."""
    words = (text or "").encode("utf-8", "replace").split()
    if runs is None or not len(runs):
        return b" ".join(words), len(words), 0
    change = np.zeros(len(words) + 1, np.int64)
    for r in runs:
        change[r["start"]] += 1
        change[r["start"] + r["count"] + WINDOW - 1] -= 1
    kept = [w for w, c in zip(words, np.cumsum(change)) if not c]
    return b" ".join(kept), len(words), len(words) - len(kept)


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep_text: bool = True) -> DataFrame:
    """One row per document: id, ``n_words``, ``n_removed``, ``kept_sha256`` and, if wanted, the ``kept`` text."""
    rows = docs.select(F.col(doc_id).alias("own_id"), F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("id"),
                       F.xxhash64(text).alias("key"), F.col(text).alias("text"))
    sent = stored(rows.select("id", "key", "text").mapInPandas(
        _send_segments(partitions(docs.sparkSession), repeated_anchors(docs, text)), _SEGMENTS), "segments")
    settled = sent.where("settled").select(F.explode(F.arrays_zip("ids", "texts", "starts", "counts")).alias("s")).select(
        F.col("s.ids").alias("id"), F.col("s.texts").alias("key"), F.col("s.starts").alias("start"), F.col("s.counts").alias("count"))
    found = sent.where("not settled").groupBy("range").applyInPandas(_repeats, "id long, key long, start int, count int")
    runs = settled.unionByName(found).groupBy("id", "key").agg(F.collect_set(F.struct("start", "count")).alias("runs"))

    def keep(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        left = [keep_first(t, r) for t, r in zip(texts, runs)]
        return pd.DataFrame({"n_words": [n for _, n, _ in left], "n_removed": [r for _, _, r in left],
                             "kept_sha256": [hashlib.sha256(k).hexdigest() for k, _, _ in left],
                             "kept": [k.decode() if keep_text else None for k, _, _ in left]})

    keep.__annotations__ = {"texts": pd.Series, "runs": pd.Series, "return": pd.DataFrame}
    kept = F.pandas_udf(keep, "n_words long, n_removed long, kept_sha256 string, kept string")("text", "runs")
    out = rows.join(runs, ["id", "key"], "left").select(F.col("own_id").alias(doc_id), kept.alias("k")).select(doc_id, "k.*")
    return out if keep_text else out.drop("kept")
