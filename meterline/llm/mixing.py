"""Mix sources to target weights by drawing fixed-length blocks of words.

Each source's documents, one after another, form a stream of words that is cut into blocks. A
mixture takes whole passes over a source and then a part of one more. The slots of all sources
are dealt to output shards by multinomial draws from what is left of each, so that the totals
meet the targets; a slot finds its block through a pseudorandom permutation of the source's
block indexes, and documents find their slots by joining on the block.

Documents without words are never taken. A null source is a source of its own.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import WORDS, running_start, stored

BLOCK_WORDS = 256
SHARDS = 64
#: Weights of the sources in code point order (null last), repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mixture as a share of all words, and passes over one source at most.
SHARE = 1.5
MOST_PASSES = 2
#: Parts of a source that are put in order on their own.
SECTIONS = 8192


def target_sizes(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                 most: float = MOST_PASSES) -> list[float]:
    """Words wanted of each source: by weight, but at most ``most`` times its size.

    What a full source can't take is shared again among the others by weight.
    """
    weight = np.resize(np.array(weights, float), len(sizes)) * (np.array(sizes) > 0)
    limit, target = most * np.array(sizes, float), np.zeros(len(sizes))
    total, free = share * sum(sizes), weight > 0
    while free.any():
        target[free] = (total - target[~free].sum()) * weight[free] / weight[free].sum()
        over = free & (target > limit)
        if not over.any():
            break
        target[over] = limit[over]
        free &= ~over
    return target.tolist()


def _multiplier(n: int, k: int) -> int:
    """A factor that permutes the indexes 0 to n - 1."""
    a = max(1, int(n * 0.6180339887) + k)
    while math.gcd(a, n) != 1:
        a += 1
    return a


def plan_slots(sizes: list[int], targets: list[float], block: int, shards: int, seed: int) -> list[tuple[int, ...]]:
    """``(source_no, shard, first_slot, slots)`` rows: multinomial counts for each output shard.

    A source has as many slots as its target needs, and no shard draws more than is left.
    """
    left = np.array([_slots(s, round(t), block) for s, t in zip(sizes, targets)], "int64")
    used, rng, plan = np.zeros_like(left), np.random.default_rng(seed), []
    for shard in range(shards):
        total = int(left.sum())
        if not total:
            break
        wanted = total // (shards - shard)
        drawn = left.copy() if shard == shards - 1 else np.minimum(rng.multinomial(wanted, left / total), left)
        plan += [(i, shard, int(used[i]), int(n)) for i, n in enumerate(drawn) if n]
        used, left = used + drawn, left - drawn
    return plan


def _slots(size: int, target: int, block: int) -> int:
    passes, rest = divmod(target, size) if size else (0, 0)
    return passes * -(-size // block) + -(-rest // block)


def mixture(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
            weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, block: int = BLOCK_WORDS,
            shards: int = SHARDS, seed: int = 7, row: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and targets, and the pieces of them that the mixture takes.

    First table: ``row`` (number of the input row), id, ``size``, ``source_size``, ``target``.
    Second: ``row``, ``first_word``, ``words``, ``pass`` (0 for a source's first), ``shard``,
    ``slot``. ``row`` names a column that numbers the rows; without it they are numbered here.
    Documents follow each other by a hash of id and text, so the same documents give the same mixture
    however they are partitioned.
    """
    spark = docs.sparkSession
    key = F.struct(F.col(source).isNull().alias("unknown"), F.col(source).cast("string").alias("name"))
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORDS)), F.lit(0)).cast("long")
    number = F.col(row) if row else F.monotonically_increasing_id()
    sizes = stored(docs.select(number.alias("row"), F.col(doc_id), key.alias("key"), size.alias("size"), F.xxhash64(text).alias("digest")), "document-sizes")
    # One row per source goes to the driver.
    found = sorted(sizes.groupBy("key").agg(F.sum("size").alias("n")).collect(), key=lambda r: (r.key[0], r.key[1] or ""))
    totals = [r.n for r in found]
    targets = target_sizes(totals, weights, share)
    sources = spark.createDataFrame(
        [(r.key, i, r.n, t, r.n // block, _multiplier(max(r.n // block, 1), i), _slots(r.n, round(t), block), round(t) % max(r.n, 1) % block)
         for i, (r, t) in enumerate(zip(found, targets))],
        "key struct<unknown: boolean, name: string>, source_no int, source_size long, target double, "
        "full_blocks long, factor long, all_slots long, last_words long")
    placed = running_start(sizes.join(F.broadcast(sources.select("key", "source_no", "source_size", "target")), "key").drop("key"),
                           "source_no", F.col("size"), [doc_id, "digest"], "start", SECTIONS)
    # The words of a document lie in blocks start // block to (start + size - 1) // block.
    parts = placed.where("size > 0").select(
        "row", "source_no", "start", "size",
        F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block))).alias("block"))
    slots = (spark.createDataFrame(plan_slots(totals, targets, block, shards, seed), "source_no int, shard int, first long, n long")
             .withColumn("slot", F.explode(F.expr("sequence(first, first + n - 1)")))
             .join(F.broadcast(sources.drop("key", "target")), "source_no")
             .withColumn("blocks", F.ceil(F.col("source_size") / block))
             .withColumn("pass", F.floor(F.col("slot") / F.col("blocks")))
             .withColumn("index", F.col("slot") % F.col("blocks")))
    # Full blocks are permuted; a shorter last block keeps its place, so only the last slot is cut.
    slots = slots.select(
        "source_no", "shard", "slot", "pass",
        F.expr("if(index < full_blocks, cast((cast(index as decimal(19,0)) * factor + pass) % greatest(full_blocks, 1) as long), index)").alias("block"),
        F.expr(f"if(slot = all_slots - 1 and last_words > 0, last_words, {block})").alias("block_words"))
    first = F.greatest("start", F.col("block") * block)
    last = F.least(F.col("start") + F.col("size"), F.col("block") * block + F.col("block_words"))
    pieces = (parts.join(slots, ["source_no", "block"])
              .select("row", (first - F.col("start")).alias("first_word"), (last - first).alias("words"), "pass", "shard", "slot")
              .where("words > 0"))
    return placed.select("row", doc_id, "size", "source_size", "target"), pieces


def words_taken(docs: DataFrame, **options) -> DataFrame:
    """One row per document: id, ``size``, ``source_size``, ``target``, ``taken`` (words, repeats counted)."""
    rows, pieces = mixture(docs, **options)
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    return rows.join(taken, "row", "left").drop("row").withColumn("taken", F.coalesce("taken", F.lit(0)))


def mixed_documents(docs: DataFrame, text: str = "text", length: str = "n_chars", **options) -> DataFrame:
    """The mixture as documents: one row for each pass over a document, with its other columns.

    A pass that takes a whole document repeats its text; one that takes a part holds the words
    taken, joined by single spaces. ``length``, if there is such a column, is the new text's
    number of characters.
    """
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*(docs[c] for c in docs.columns)).alias("doc")), "numbered-documents")
    others = [F.col("doc")[c].alias(c) for c in docs.columns if c != "row"]
    sizes, pieces = mixture(numbered.select("row", *others), text=text, row="row", **options)
    taken = (pieces.groupBy("row", "pass").agg(
        F.sum("words").alias("taken"), F.array_sort(F.collect_list(F.struct("first_word", "words"))).alias("parts"))
        .join(sizes.select("row", "size"), "row"))
    whole = F.col("taken") == F.col("size")
    words = F.regexp_extract_all(F.col("doc")[text], F.lit(WORDS), F.lit(0))
    part = F.transform(F.array(words), lambda w: F.array_join(F.flatten(F.transform(
        "parts", lambda p: F.slice(w, p.first_word.cast("int") + 1, p.words.cast("int")))), " "))[0]
    out = numbered.join(taken, "row").withColumn("mixed", F.when(whole, F.col("doc")[text]).otherwise(part))
    changed = {text: F.col("mixed")} | ({length: F.length("mixed").cast(docs.schema[length].dataType)} if length in docs.columns else {})
    return out.select(*(changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))
