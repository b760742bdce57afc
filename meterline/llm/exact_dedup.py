"""Exact deduplication that treats very frequent texts apart.

A Misra-Gries summary of each partition finds the digests that may be frequent; their exact
counts are taken, and the confirmed ones, at most ``slots`` + 1 rows, are broadcast. Copies of
frequent texts are then settled where they are, without a shuffle, and only the other digests
are brought together by key.

Texts are equal when they are identical after each run of ASCII white space became one space;
a null text counts as empty. Of equal texts the row with the smallest id stays (null ids come
last; of rows that share id and text, one stays).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import SPACES, stored

#: Counters of a summary; digests more frequent than one row in ``SLOTS`` + 1 are always found.
SLOTS = 1000


def text_digest(text: str = "text") -> Column:
    """SHA-256 of a text with its white space made plain, in lower-case hexadecimal."""
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACES, " "), 256)


def _summaries(slots: int):
    def summary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for batch in batches:
            counts = counts.add(batch["digest"].value_counts(), fill_value=0)
            if len(counts) > slots:
                counts = counts - counts.nlargest(slots + 1).iloc[-1]
                counts = counts[counts > 0]
        yield pd.DataFrame({"digest": counts.index.astype(str), "seen": counts.to_numpy("int64")})

    return summary


def frequent_digests(digests: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Digests held by more than one row in ``slots`` + 1, with exact count and smallest row.

    Each partition's summary counts a digest too low by at most its rows / (slots + 1), and all
    summaries together count no more than all rows: so no frequent digest can be missed, and at
    most ``slots`` + 1 reach the bound.
    """
    bound = digests.count() / (slots + 1)
    maybe = (digests.select("digest").mapInPandas(_summaries(slots), "digest string, seen long")
             .groupBy("digest").agg(F.sum("seen").alias("seen")))
    # A true count above 2 * bound keeps at least this estimate.
    maybe = maybe.where(F.col("seen") >= bound).select("digest")
    return (digests.join(F.broadcast(maybe), "digest").groupBy("digest")
            .agg(F.count("*").alias("group_size"), F.min("place").alias("first"))
            .where((F.col("group_size") > 1) & (F.col("group_size") > bound)))


def copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``."""
    place = F.struct(F.col(doc_id).isNull().alias("unknown"), F.col(doc_id).alias("id"),
                     F.monotonically_increasing_id().alias("row"))
    digests = stored(docs.select(place.alias("place"), text_digest(text).alias("digest")), "digests")
    frequent = stored(frequent_digests(digests, slots), "frequent-digests")
    settled = digests.join(F.broadcast(frequent), "digest")
    group = Window.partitionBy("digest")
    rest = digests.join(F.broadcast(frequent.select("digest")), "digest", "left_anti").select(
        "digest", "place", F.count("*").over(group).alias("group_size"), F.min("place").over(group).alias("first"))
    return settled.unionByName(rest).select(
        F.col("place.id").alias(doc_id), F.col("first.id").alias("keep_id"), "group_size",
        (F.col("place") == F.col("first")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    place = F.struct(F.col(doc_id).isNull().alias("unknown"), F.col(doc_id).alias("id"))
    digest = text_digest(text)
    digests = stored(docs.select(place.alias("place"), digest.alias("digest")), "digests")
    frequent = stored(frequent_digests(digests, slots), "frequent-digests")
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), place.alias("place"), digest.alias("digest"))
    left = (rows.join(F.broadcast(frequent.select("digest", "first")), "digest", "left")
            .where(F.col("first").isNull() | (F.col("place") == F.col("first"))))
    # The first row of each digest; Spark keeps one row per task and digest before it shuffles.
    ranked = left.withColumn("rank", F.row_number().over(Window.partitionBy("digest").orderBy("place")))
    return ranked.where("rank = 1").select("doc.*")
