"""Best-fit packing of documents into training sequences of a fixed number of tokens.

Documents are tokenized where they lie. Only the histogram of piece lengths, one row per
possible length, goes to the driver, which packs counts instead of documents: best fit, longest
first. The plan says which ranks of a length take which places; pieces then find their place by
their rank among the pieces of the same length.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import in_chunks, running_start, stored

MAX_TOKENS = 1024
#: Id that ends each document.
END_ID = 2
END_OF_TEXT = "<|endoftext|>"
#: How byte-level BPE cuts a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE_TYPES = {"id": pa.string(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "ids": pa.binary()}

_encodings: dict = {}


def _encoding(ranks_text: bytes):
    """The tokenizer of a rank file, built once per worker."""
    import tiktoken

    key = hash(ranks_text)
    if key not in _encodings:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks_text.splitlines())}
        _encodings[key] = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                            special_tokens={END_OF_TEXT: len(ranks)})
    return _encodings[key]


def id_type(ranks_text: bytes) -> str:
    """The numpy type of packed ids: 16 bits each where the vocabulary allows it."""
    return "<u2" if ranks_text.count(b"\n") < 65_000 else "<u4"


def cut_points(n: int, max_tokens: int) -> list[int]:
    """Where the pieces of ``n`` tokens start: full pieces after a first one that may be shorter."""
    return [0, *range(n % max_tokens or max_tokens, n, max_tokens)]


def token_pieces(docs: DataFrame, ranks_path: str, doc_id: str = "doc_id", text: str = "text",
                 max_tokens: int = MAX_TOKENS, keep_ids: bool = True) -> DataFrame:
    """Tokenize whole texts (null: empty), end each with ``END_ID`` and cut the long ones.

    ``ranks_path`` names a byte-level BPE rank file, read on the driver and sent along. ``ids`` holds
    the ids of a piece as the bytes of numbers of ``id_type``.
    """
    with open(ranks_path, "rb") as f:
        ranks_text = f.read()
    kind = id_type(ranks_text)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _encoding(ranks_text).encode_to_numpy, np.array([END_ID], "<u4")
        for batch in batches:
            keys, texts = batch["id"].to_pylist(), [t or "" for t in batch["text"].to_pylist()]
            for own in in_chunks(texts):  # so that the ids of only so much text are held at a time
                rows = []
                for key, text in zip(keys[own], texts[own]):
                    ids = np.concatenate((encode(text, allowed_special="all"), end))
                    starts = cut_points(len(ids), max_tokens)
                    for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                        rows.append((key, k, a, b - a, zlib.crc32(ids[a:b]), ids[a:b].astype(kind).tobytes() if keep_ids else None))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), PIECE_TYPES.values())], [*PIECE_TYPES])

    # Document ids travel as text, so that ids of any type, null ones too, come back as they were.
    id_kind = docs.schema[doc_id].dataType.simpleString()
    return (docs.select(F.col(doc_id).cast("string").alias("id"), F.col(text).alias("text"))
            .mapInArrow(pieces, "id string, piece int, start long, length long, ids_crc32 long, ids binary")
            .withColumn("id", F.col("id").cast(id_kind)).withColumnRenamed("id", doc_id))


def plan_packing(histogram: dict[int, int], max_tokens: int = MAX_TOKENS) -> list[tuple[int, ...]]:
    """Best fit over counts: ``(length, first_rank, last_rank, each, sequence, offset)`` rows.

    Pieces of a length are taken longest first. Sequences with the same room left form runs of
    consecutive numbers. A run takes ``each`` pieces per sequence from ``offset`` on: the piece
    of rank r goes to sequence + (r - first_rank) // each. Planning time depends on the number
    of lengths, not of pieces.
    """
    plan, made = [], 0
    room: dict[int, list[tuple[int, int]]] = {}  # room left -> runs (first sequence, how many)
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            best = next((r for r in range(length, max_tokens + 1) if room.get(r)), None)
            if best is None:
                best = max_tokens
                each = best // length
                room[best] = [(made, -(-left // each))]
                made += room[best][0][1]
            first, n = room[best].pop()
            each = best // length
            full = min(n, left // each)
            if full:
                plan.append((length, rank, rank + full * each - 1, each, first, max_tokens - best))
                room.setdefault(best - each * length, []).append((first, full))
                rank, left = rank + full * each, left - full * each
            if full < n and 0 < left < each:
                plan.append((length, rank, rank + left - 1, each, first + full, max_tokens - best))
                room.setdefault(best - left * length, []).append((first + full, 1))
                rank, left, full = rank + left, 0, full + 1
            if full < n:
                room.setdefault(best, []).append((first + full, n - full))
    return plan


def pack(pieces: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Give each stored piece its ``sequence_id`` and ``offset``; offsets leave no gaps.

    ``pieces`` needs ``length`` (1 to ``max_tokens``), ``piece`` and ``ids_crc32``; repeated
    rows are pieces of their own. An empty table stays empty.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = pieces.sparkSession.createDataFrame(
        plan_packing(histogram, max_tokens), "length long, first_rank long, last_rank long, each long, sequence long, place long")
    key = [c for c in pieces.columns if c not in ("length", "ids")]
    ranked = running_start(pieces, "length", F.lit(1), key, "rank")
    since = F.col("rank") - F.col("first_rank")
    placed = ranked.join(F.broadcast(plan), "length").where("rank between first_rank and last_rank")
    return placed.select(*(placed[c] for c in pieces.columns),
                         (F.col("sequence") + F.floor(since / F.col("each"))).alias("sequence_id"),
                         (F.col("place") + since % F.col("each") * F.col("length")).alias("offset"))


def unpacked_ids(packed: pa.Array, kind: str) -> pa.Array:
    """Lists of ids from their packed bytes, a whole batch at once; no list is made for a single piece."""
    ends = np.cumsum([0, *pc.binary_length(packed).to_numpy(zero_copy_only=False)]) // np.dtype(kind).itemsize
    ids = np.frombuffer(b"".join(packed.to_pylist()), kind)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype("i4")))


def packed_documents(docs: DataFrame, ranks_path: str, keep_ids: bool = True, **names: str) -> DataFrame:
    """Tokenize, cut and pack ``docs``; ``ids`` are the token ids of each piece."""
    pieces = token_pieces(docs, ranks_path, keep_ids=keep_ids, **names)
    placed = pack(stored(pieces if keep_ids else pieces.drop("ids"), "token-pieces"))
    if not keep_ids:
        return placed
    with open(ranks_path, "rb") as f:
        kind = id_type(f.read())

    def unpacked(packed: pa.Array) -> pa.Array:
        return unpacked_ids(packed, kind)

    return placed.withColumn("ids", F.arrow_udf(unpacked, "array<int>")("ids"))
