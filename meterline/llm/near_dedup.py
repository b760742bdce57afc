"""Near copies: documents whose sets of five-word sequences have a Jaccard similarity of 0.75 or more.

The join is exact. Sequences are ordered from rare to frequent by the number of documents that
hold them; two similar documents share one of their rarest quarter, so only documents that meet
in such a prefix are compared, after filters on length, on the position of the common sequence
and on counts of the sequences behind it, once per pair.

Counting needs every sequence, so postings travel as packed hashes: tasks send, for each range of
hashes, the sorted hashes of their documents, and get back those that occur elsewhere too. A
document with too few of these can't have a near copy and is done.

Large groups of copies don't make all pairs. Equal sets count once. In each round documents are
compared with one hub per common sequence, and linked groups are merged; at last the remaining
pairs of different groups are compared, whichever sequence they share. The first hubs are the
documents whose sequences are the most frequent ones: of many edited copies, these are the least
edited, and what resembles any copy mostly resembles them.

Words are runs of anything but ASCII white space, with A-Z in lower case. Documents with fewer
words than a sequence have their whole text as one; those without words are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import by_range, discard, hashed_words, in_chunks, mixed, packed, partitions, shingle_hashes, small_side, stored, unpacked

SHINGLE = 5
#: Bytes of text whose postings a task packs together, and documents at most.
CHUNK_BYTES = 6 << 20
#: Hub rounds go on while more pairs than this, for each rare sequence of a document, are left to
#: compare and the last round has at least halved them. The rest is compared pair by pair.
PAIRS_LEFT = 0.25
#: Groups of hashes whose counts bound how much two sets differ.
COUNTERS = 16

_POSTINGS = "range int, chunk long, hashes binary, ranks binary, rows array<long>, ids array<long>, sizes array<int>"


def shingle_sets(texts: list[bytes], k: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct (hash << 16 | text number) values, and how many each text has."""
    found = []
    for part in in_chunks(texts):
        words, lengths = hashed_words([t.lower() for t in texts[part]])
        owner = np.repeat(np.arange(part.start, part.start + len(lengths), dtype=np.uint64), lengths)
        hashes = shingle_hashes(words, k)
        whole = owner[: len(hashes)] == owner[k - 1 : k - 1 + len(hashes)]
        found.append(hashes[whole] & np.uint64(2**64 - 2**16) | owner[: len(hashes)][whole])
        starts = np.cumsum(lengths) - lengths
        for i in np.flatnonzero((lengths > 0) & (lengths < k)):
            short = np.uint64(lengths[i])
            for w in words[starts[i] : starts[i] + lengths[i]]:
                short = mixed(np.array([short]) * np.uint64(31) + w)[0]
            found.append(np.array([short & np.uint64(2**64 - 2**16) | np.uint64(part.start + i)], np.uint64))
    values = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]))
    return values, np.bincount((values & np.uint64(0xFFFF)).astype(int), minlength=len(texts))


def _send(ranges: int):
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for own in in_chunks(texts, CHUNK_BYTES, 0xFFFF):
                values, sizes = shingle_sets([t.encode("utf-8", "replace") for t in texts[own]])
                rows = batch["row"].iloc[own].tolist()
                out = [(r, rows[0], packed(v), None, None, None, None) for r, v in by_range(values, ranges)]
                ids = [None if pd.isna(i) else int(i) for i in batch["id"].iloc[own]]
                out.append((rows[0] % ranges, rows[0], None, None, rows, ids, sizes.tolist()))
                yield pd.DataFrame(out, columns=["range", "chunk", "hashes", "ranks", "rows", "ids", "sizes"])

    return send


def _shared(group: pd.DataFrame) -> pd.DataFrame:
    """Of one range of hashes, keep what several documents hold, with a rank that grows with their number."""
    heads, sent = group[group["hashes"].isna()], group[group["hashes"].notna()]
    if not len(sent):
        return heads
    parts = [unpacked(h) for h in sent["hashes"]]
    keys = np.concatenate(parts) >> np.uint64(16)
    order = np.argsort(keys, kind="stable")
    edges = np.flatnonzero(np.diff(keys[order], prepend=keys[order[0]] + np.uint64(1)))
    times = np.diff(edges, append=len(keys))
    held = np.empty(len(keys), np.int64)
    held[order] = np.repeat(times, times)
    rank = np.minimum(8 * np.log2(held), 127).astype(np.uint8)
    at, hashes, ranks = 0, [], []
    for p in parts:
        common = held[at : at + len(p)] > 1
        hashes.append(packed(p[common]))
        ranks.append(rank[at : at + len(p)][common].tobytes())
        at += len(p)
    return pd.concat([heads, sent.assign(hashes=hashes, ranks=ranks)])


def _documents(group: pd.DataFrame) -> pd.DataFrame:
    """A chunk's documents with their common sequences, rarest first, if they may have near copies."""
    head, sent = group[group["hashes"].isna()].iloc[0], group[group["hashes"].notna()]
    sizes = np.array(head["sizes"], int)
    values = np.concatenate([np.zeros(0, np.uint64), *map(unpacked, sent["hashes"])])
    ranks = np.frombuffer(b"".join(sent["ranks"]), np.uint8).astype(np.uint64)
    owner = (values & np.uint64(0xFFFF)).astype(int)
    common = np.bincount(owner, minlength=len(sizes))
    maybe = (sizes > 0) & (4 * common >= 3 * sizes)
    kept = maybe[owner]
    tokens, owner = ((ranks << np.uint64(48)) | (values >> np.uint64(16)))[kept].astype(np.int64), owner[kept]
    counts = np.bincount(owner * COUNTERS + tokens % COUNTERS, minlength=len(sizes) * COUNTERS).astype(np.int32)
    tokens = np.split(tokens[np.lexsort((tokens, owner))], np.cumsum(np.where(maybe, common, 0))[:-1])
    known = lambda values: [v if m else None for v, m in zip(values, maybe)]
    return pd.DataFrame({"row": head["rows"], "id": pd.array(head["ids"], "Int64"), "n": sizes,
                         "tokens": known(tokens), "counts": known(counts.reshape(-1, COUNTERS))})


def _needed(n: Column, m: Column) -> Column:
    """Common sequences that two sets of these sizes need: 100 * common >= 75 * union."""
    return F.ceil((n + m) * 3 / 7)


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (node, grp) after joining the groups of linked nodes a and b; the smallest number stays."""
    side = lambda name: groups.select(F.col("node").alias(name), F.col("grp").alias(f"g{name}"))
    pair = lambda x, y: (F.least(x, y).alias("lo"), F.greatest(x, y).alias("hi"))
    edges = stored(links.join(side("a"), "a").join(side("b"), "b").select(*pair("ga", "gb")).where("lo < hi").distinct(), "edges")
    while not edges.isEmpty():
        up = stored(edges.groupBy("hi").agg(F.min("lo").alias("to")), "parents")
        while True:  # follow parents to their roots
            over = up.select(F.col("hi").alias("to"), F.col("to").alias("next"))
            longer = stored(up.join(over, "to", "left").select("hi", F.coalesce("next", "to").alias("to"), F.col("next").isNotNull().alias("moved")), "parents")
            up = longer.select("hi", "to")
            if longer.where("moved").isEmpty():
                break
        root = lambda df, c: df.join(up.select(F.col("hi").alias(c), F.col("to").alias("root")), c, "left").withColumn(c, F.coalesce("root", c)).drop("root")
        groups = stored(root(groups, "grp").select("node", "grp"), "groups")
        edges = stored(root(root(edges, "lo"), "hi").select(*pair("lo", "hi")).where("lo < hi").distinct(), "edges")
    return groups


def _similar(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar, each verified once on its whole sets."""
    pairs = stored(pairs, "candidates")
    side = lambda x: nodes.select(F.col("node").alias(x), F.col("n").alias(f"n{x}"), F.col("tokens").alias(f"t{x}"))
    hubs = side("b").join(small_side(stored(pairs.select("b").distinct(), "hubs")), "b")
    both = side("a").join(small_side(pairs), "a").join(hubs, "b")
    return both.where(F.size(F.array_intersect("ta", "tb")) >= _needed(F.col("na"), F.col("nb"))).select("a", "b")


def near_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", row: str | None = None) -> DataFrame:
    """One row per document: ``row``, ``id``, ``n`` (its set's size) and ``grp``, equal for connected documents.

    ``row`` names a column that numbers the rows of ``docs``; without it they are numbered here.
    Ids are integers; null ones are allowed.
    """
    ranges = 4 * partitions(docs.sparkSession)
    number = F.col(row) if row else F.monotonically_increasing_id()
    sent = docs.select(number.alias("row"), F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).mapInPandas(_send(ranges), _POSTINGS)
    sets = stored(sent.groupBy("range").applyInPandas(_shared, _POSTINGS).groupBy("chunk")
                  .applyInPandas(_documents, "row long, id long, n int, tokens array<long>, counts array<int>"), "common-sequences")
    # Equal sets are one node, named by its smallest row. Sets with sequences of their own are unlike all others.
    same = F.when(F.size("tokens") == F.col("n"), F.sha2(F.array_join("tokens", ","), 256)).otherwise(F.col("row").cast("string"))
    keyed = stored(sets.where("tokens is not null").select("row", same.alias("same")), "set-digests")
    names = keyed.groupBy("same").agg(F.min("row").alias("node"))
    members = stored(keyed.join(names, "same").select("row", "node"), "members")
    nodes = stored(sets.join(small_side(members.where("row = node").select("row")), "row").select(F.col("row").alias("node"), "n", "tokens", "counts"), "nodes")
    sizes = stored(sets.select("row", "id", "n"), "set-sizes")
    discard(sets, keyed)
    # Tokens start with the rank of their frequency; sequences of the document's own count as 0.
    typical = F.aggregate("tokens", F.lit(0).cast("long"), lambda s, t: s + F.shiftright(t, 48)) / F.col("n")
    groups = stored(nodes.select("node", F.col("node").alias("grp")), "groups")

    own = F.col("n") - F.size("tokens")  # sequences that no other document holds come first
    in_prefix = F.greatest(F.col("n") - F.ceil(F.col("n") * 0.75) + 1 - own, F.lit(0)).cast("int")
    # Two steps, so that a document's sums are taken once and not again for each of its sequences.
    rare = nodes.select("node", "n", own.alias("own"), "counts", typical.alias("typical"), F.slice("tokens", 1, in_prefix).alias("rare"))
    prefix = stored(rare.select("node", "n", "own", "counts", "typical", F.posexplode("rare").alias("i", "token"))
                    .withColumn("at", F.col("own") + F.col("i")).drop("i"), "prefixes")

    entries, before = prefix.count(), float("inf")
    for turn in count():
        # Left are pairs of different groups. One of the two is outside its sequence's largest group.
        here = prefix.join(groups, "node")
        parts = here.groupBy("token", "grp").count()
        largest = parts.groupBy("token").agg(F.max(F.struct("count", "grp")).alias("top"), F.sum("count").alias("all"), F.count("*").alias("parts"))
        largest = stored(largest.where("parts > 1").select("token", F.col("top.grp").alias("top"), F.expr("(all - top.count) * all").alias("pairs")), "divided-sequences")
        left = largest.agg(F.sum("pairs")).first()[0] or 0
        if turn and (left <= PAIRS_LEFT * entries or left > before / 2):
            break
        before = left if turn else float("inf")
        if turn:
            # Groups only grow, so a sequence that lies in one of them never has anything left to compare.
            divided = stored(prefix.join(small_side(largest.select("token")), "token", "left_semi"), "prefixes")
            discard(prefix)
            prefix = divided
            here = prefix.join(groups, "node")
        # Hubs are chosen by sequence and class of length, so that lengths allow a link.
        fitness = F.xxhash64("node", F.lit(turn)) if turn else F.col("typical")
        here = here.select("token", "node", "grp", fitness.alias("fitness"), F.floor(F.log("n") / 0.2).alias("size_class"))
        hub = here.groupBy("token", "size_class").agg(
            F.max(F.struct("fitness", "node", "grp")).alias("hub"), F.min("grp").alias("g1"), F.max("grp").alias("g2")).where("g1 < g2")
        near = here.join(hub, ["token", "size_class"]).where(F.col("grp") != F.col("hub.grp"))
        # The hubs that a document shares most of its rare sequences with: one at first, later more.
        best = (near.groupBy("node", F.col("hub.node").alias("b")).count().groupBy(F.col("node").alias("a"))
                .agg(F.slice(F.sort_array(F.collect_list(F.struct("count", "b")), False), 1, 4 if turn else 1).alias("best")))
        groups = _merged(groups, _similar(best.select("a", F.explode("best.b").alias("b")), nodes))
    mixed_rows = stored(here.join(largest.drop("pairs"), "token"), "mixed-sequences")
    a, b = mixed_rows.where("grp != top").alias("a"), mixed_rows.alias("b")
    need = _needed(F.col("a.n"), F.col("b.n"))
    differ = F.aggregate(F.zip_with("a.counts", "b.counts", lambda x, y: F.abs(x - y)), F.lit(0), lambda s, x: s + x)
    pairs = (a.join(b, F.col("a.token") == F.col("b.token"))
             .where((F.col("a.grp") != F.col("b.grp")) & ((F.col("b.grp") == F.col("b.top")) | (F.col("a.node") < F.col("b.node"))))
             .where((F.least("a.n", "b.n") * 4 >= F.greatest("a.n", "b.n") * 3)
                    & (F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at")) >= need)
                    & (differ + F.col("a.own") + F.col("b.own") <= F.col("a.n") + F.col("b.n") - 2 * need))
             .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())
    groups = _merged(groups, _similar(pairs, nodes))
    found = members.join(groups, "node").select("row", "grp")
    found = stored(sizes.join(found, "row", "left").withColumn("grp", F.coalesce("grp", "row")), "near-groups")
    discard(nodes, prefix, mixed_rows, members, sizes)
    return found


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles`` and ``component_id``, the smallest id it is connected with."""
    rows = near_groups(docs, doc_id, text)
    smallest = rows.groupBy("grp").agg(F.min("id").alias("component_id"))
    return rows.join(smallest, "grp").select(F.col("id").alias(doc_id), F.col("n").cast("long").alias("n_shingles"), "component_id")


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the document of smallest id of each group of connected near copies, all columns unchanged."""
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*(docs[c] for c in docs.columns)).alias("doc")), "numbered-documents")
    rows = near_groups(numbered.select("row", F.col("doc")[doc_id].alias(doc_id), F.col("doc")[text].alias(text)), doc_id, text, "row")
    place = F.struct(F.col("id").isNull(), "id", "row")
    first = rows.groupBy("grp").agg(F.min(place).alias("first"), F.count("*").alias("size")).where("size > 1")
    dropped = stored(rows.join(first, "grp").where(F.col("row") != F.col("first.row")).select("row"), "near-copies")
    return numbered.join(small_side(dropped), "row", "left_anti").select("doc.*")
