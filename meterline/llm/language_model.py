"""A hierarchical Pitman-Yor model of words, trained and applied where pairs of words are counted.

Every word has a restaurant whose customers are the words that followed it; all restaurants share
one parent, whose customers are their tables. Gibbs sampling seats the customers. Pairs of words
lie in cells of a square grid: the word's hash tells the row, that of the word before the column,
so neither a frequent word nor its followers pile up in one task. What cells need from each other
are totals by word, summed up after each sweep and joined to the cells again. The predictive
probabilities are averaged over the last sweeps.

To score texts, each chunk of them asks every cell once for each of its pairs, and adds up the
answers where the texts lie.

Tokens are runs of anything but ASCII white space, with A-Z in lower case, and one end token for
each text. A word never seen in training has the probability that the parent leaves to one of
``distinct + 1`` equally likely words, and after such a word the parent alone decides.

Null texts count as empty: they have only the end token. Repeated rows are scored, and learnt from,
each on its own; null ids stay null. An empty table gives an empty result. Columns other than the
id and the text are not read, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import by_range, discard, hashed_words, in_chunks, mixed, packed, partitions, stored_alone, unpacked

#: Bits of the hash of the word before.
BEFORE_BITS = 40
#: Characters of the texts that are counted or scored together.
CHUNK_CHARS = 3 << 20
DISCOUNT, STRENGTH = 0.8, 1.0
#: Sweeps that are dropped, and sweeps after them whose probabilities are averaged.
BURN_IN, SAMPLES = 1, 2

_BEFORE = np.uint64((1 << BEFORE_BITS) - 1)
_SHIFT = np.uint64(BEFORE_BITS)
_END = np.uint64(0x5851F42D4C957F2D)
#: Bits of the hash that asks for a pair in its cell, and the steps of a unit in the answered logarithms.
ASKED_BITS, STEPS = 48, 1 << 16


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every token, hash of the one before, and the number of its text."""
    found = []
    for part in in_chunks(texts):
        words, lengths = hashed_words([t.lower() for t in texts[part]])
        words = np.insert(words, np.cumsum(lengths), _END)
        before = np.concatenate(([_END], words[:-1])) >> np.uint64(64 - BEFORE_BITS)
        found.append((words, before, np.repeat(np.arange(part.start, part.stop), lengths + 1)))
    return tuple(map(np.concatenate, zip(*found)))


def _planes(values: np.ndarray) -> bytes:
    """Whole numbers as bytes, equal places together, so that they compress."""
    return np.ascontiguousarray(values, np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _pair_hash(words: np.ndarray, before: np.ndarray) -> np.ndarray:
    return mixed(words ^ mixed(before))


def _cell(words: np.ndarray, before: np.ndarray, side: int) -> np.ndarray:
    side = np.uint64(side)
    return (((words >> np.uint64(32)) * side >> np.uint64(32)) * side + (before * side >> _SHIFT)).astype(np.int32)


def _by_cell(cell: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """The order that puts pairs of a cell together, and each cell with its places in that order."""
    # Sorting is much faster while the numbers fit into 16 bits.
    order = np.argsort(cell.astype(np.min_scalar_type(cell.max())), kind="stable")
    edges = np.append(np.flatnonzero(np.diff(cell[order], prepend=-1)), len(cell))
    return order, [(int(cell[order[a]]), slice(a, b)) for a, b in zip(edges[:-1], edges[1:])]


def _by_first(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in the order in which they first occur, and each value's place among them."""
    distinct, at = np.unique(words, return_inverse=True)
    first = np.empty(len(distinct), np.int64)
    first[at[::-1]] = np.arange(len(at))[::-1]
    order = np.argsort(first)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return distinct[order], place[at]


def _numbered(number: np.ndarray, before: np.ndarray) -> np.ndarray:
    return (number.astype(np.uint64) << _SHIFT) | before


class _Asked:
    """The distinct pairs of some texts by cell, and in each by the hash that asks for them."""

    def __init__(self, texts: list[str | None], side: int):
        word, before, self.owner = tokens(_encoded(texts))
        hashes, at = np.unique(_pair_hash(word, before), return_inverse=True)
        one = np.empty(len(hashes), np.int64)
        one[at] = np.arange(len(at))
        cell = _cell(word[one], before[one], side)
        order, self.cells = _by_cell(cell)
        self.hashes, self.words, self.cell = (hashes >> np.uint64(64 - ASKED_BITS))[order], word[one][order], cell[order]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.at = place[at]


def _encoded(texts: list[str | None]) -> list[bytes]:
    return [(t or "").encode("utf-8", "replace") for t in texts]


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, pd.DataFrame]]:
    """Numbered chunks of a partition's rows: the same ones whenever the same rows come in."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for rows in in_chunks([t or "" for t in batch["text"]], CHUNK_CHARS):
            yield number, batch.iloc[rows]
            number += 1


def _send(side: int):
    """The pairs of each chunk of texts by cell, with their counts in training."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, rows in _chunks(batches):
            word, before, owner = tokens(_encoded(rows["text"].tolist()))
            distinct, at = np.unique(word, return_inverse=True)
            pairs, at = np.unique(_numbered(at, before), return_inverse=True)
            counts = np.bincount(at, weights=~rows["held_out"].to_numpy(bool)[owner]).astype(np.int64)
            number, before = (pairs >> _SHIFT).astype(np.int64), pairs & _BEFORE
            order, cells = _by_cell(_cell(distinct[number], before, side))
            number, before, counts, out = number[order], before[order], counts[order], []
            for cell, own in cells:
                words, place = np.unique(number[own], return_inverse=True)
                out.append((cell, packed(distinct[words]), packed(_numbered(place, before[own])), _planes(counts[own])))
            yield pd.DataFrame(out, columns=["cell", "words", "pairs", "counts"])

    return send


def _ask(side: int):
    """Hashes of the pairs of each chunk of texts by cell."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number, rows in _chunks(batches):
            own = _Asked(rows["text"].tolist(), side)
            yield pd.DataFrame([(cell, number, packed(own.hashes[at])) for cell, at in own.cells], columns=["cell", "chunk", "pairs"])

    return ask


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The texts with the number of their chunk and their place in it."""
    for number, rows in _chunks(batches):
        yield rows.assign(chunk=number, place=np.arange(len(rows)))


def _summed(group: pd.DataFrame) -> pd.DataFrame:
    each = [unpacked(w) for w in group["words"]]
    words = np.unique(np.concatenate(each))
    pairs = np.concatenate([_renumbered(unpacked(p), w, words) for p, w in zip(group["pairs"], each)])
    counts = np.concatenate([_from_planes(c) for c in group["counts"]])
    pairs, at = np.unique(pairs, return_inverse=True)
    counts = np.bincount(at, weights=counts).astype(np.int64)
    return pd.DataFrame({"cell": [group["cell"].iloc[0]], "words": [packed(words)], "pairs": [packed(pairs)], "counts": [_planes(counts)]})


def _renumbered(pairs: np.ndarray, own: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Pairs with the numbers that their words have among ``words``."""
    return _numbered(np.searchsorted(words, own)[(pairs >> _SHIFT).astype(np.int64)], pairs & _BEFORE)


def seat(customers: np.ndarray, pull: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables that each dish gets when its customers sit down one after another.

    ``pull`` is the weight of a new table. After the first 32 customers, groups that grow by an
    eighth are seated with the chances that held when the group began.
    """
    tables, seated = np.minimum(customers, 1), 1
    open_ = np.flatnonzero(customers > 1)
    while len(open_):
        step = np.minimum(max(1, (seated - 24) // 8), customers[open_] - seated)
        new = pull[open_] / (pull[open_] + seated - DISCOUNT * tables[open_])
        tables[open_] += rng.binomial(step, np.clip(new, 0, 1))
        seated += max(1, (seated - 24) // 8)
        open_ = open_[customers[open_] > seated]
    return tables


class _Cell:
    """The counted pairs of one cell.

    Totals are arrays of customers, tables and the parent's tables, for the cell's words as the
    parent's dishes and then for its words before as restaurants.
    """

    def __init__(self, row: pd.Series):
        self.number = int(row["cell"])
        self.words, self.pairs = unpacked(row["words"]), unpacked(row["pairs"])
        self.counts = _from_planes(row["counts"])
        self.word = (self.pairs >> _SHIFT).astype(np.int64)
        self.before, self.k = np.unique(self.pairs & _BEFORE, return_inverse=True)

    def chance(self, totals: np.ndarray, sums: dict) -> np.ndarray:
        """The parent's probability of each word."""
        _, customers, tables = totals[:, : len(self.words)]
        return (customers - DISCOUNT * tables + _new_dish(sums)) / (STRENGTH + sums["tables"])

    def sweep(self, turn: int, totals: np.ndarray, sums: dict) -> np.ndarray:
        """Seat the customers of all pairs: their tables, the same ones for the same turn and totals."""
        pull = STRENGTH + DISCOUNT * totals[1, len(self.words) :]
        return seat(self.counts, pull[self.k] * self.chance(totals, sums)[self.word], np.random.default_rng([turn, self.number]))

    def predictive(self, tables: np.ndarray, totals: np.ndarray, sums: dict) -> np.ndarray:
        """Each pair's probability of the word after the word before."""
        customers, all_tables, _ = totals[:, len(self.words) :]
        known = self.counts - DISCOUNT * tables + (STRENGTH + DISCOUNT * all_tables)[self.k] * self.chance(totals, sums)[self.word]
        return known / (STRENGTH + customers[self.k])

    def told(self, ranges: int, tables: np.ndarray) -> pd.DataFrame:
        """This cell's share of the customers and tables of its words, by range of these."""
        out = []
        for kind, (keys, at) in enumerate(((self.words, self.word), (self.before << np.uint64(64 - BEFORE_BITS), self.k))):
            share, done = np.array([np.bincount(at, weights=x, minlength=len(keys)) for x in (self.counts, tables)]), 0
            for part, some in by_range(keys, ranges):
                out.append((self.number, kind * ranges + part, packed(some), _planes(share[:, done : done + len(some)])))
                done += len(some)
        return pd.DataFrame(out, columns=["cell", "part", "words", "totals"])


def _new_dish(sums: dict) -> float:
    """Weight of a new table in the parent for any one word."""
    return (STRENGTH + DISCOUNT * sums["parent_tables"]) / (sums["distinct"] + 1)


_SUMS = ("distinct", "customers", "tables", "parent_tables")
_TOLD = "cell long, part long, words binary, totals binary"
_TOTALS = "cell long, part long, totals binary, " + ", ".join(f"{c} double" for c in _SUMS)


def _first_told(ranges: int):
    """Begin with one table for each pair."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                own = _Cell(row)
                yield own.told(ranges, np.minimum(own.counts, 1))

    return run


def _next_told(ranges: int, turn: int, sums: dict):
    def run(model: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        own = _Cell(model.iloc[0])
        return own.told(ranges, own.sweep(turn, _joined(totals), sums))

    return run


def _answer(ranges: int, turn: int, new_dish: float):
    """Add up what the cells told of a range of words, seat the parent's customers, and tell each cell."""

    def answer(group: pd.DataFrame) -> pd.DataFrame:
        group, part = group.sort_values("cell"), int(group["part"].iloc[0])
        each = [unpacked(w) for w in group["words"]]
        words, at = np.unique(np.concatenate(each), return_inverse=True)
        shares = np.concatenate([_from_planes(t).reshape(2, -1) for t in group["totals"]], axis=1)
        customers, tables = (np.bincount(at, weights=x) for x in shares)
        parent = np.zeros(len(words))
        if part < ranges:
            parent = seat(tables.astype(np.int64), np.full(len(words), new_dish), np.random.default_rng([turn, part])).astype(float)
        totals, ends = np.array([customers, tables, parent]), np.cumsum([len(w) for w in each])
        out = group[["cell", "part"]].assign(totals=[_planes(totals[:, own]) for own in np.split(at, ends[:-1])], **dict.fromkeys(_SUMS, 0.0))
        if part < ranges:
            out.iloc[0, 3:] = [float((customers > 0).sum()), customers.sum(), tables.sum(), parent.sum()]
        return out

    return answer


def _joined(totals: pd.DataFrame) -> np.ndarray:
    return np.concatenate([_from_planes(t).reshape(3, -1) for t in totals.sort_values("part")["totals"]], axis=1)


def _grid_side(docs: DataFrame) -> int:
    return ceil(sqrt(6 * partitions(docs.sparkSession)))


def train(docs: DataFrame) -> tuple[DataFrame, list[tuple[DataFrame, dict]]]:
    """The counted pairs by cell, and the totals by word that each of the last sweeps began or ended with.

    Pairs of held out texts are among them, with no customers.
    """
    ranges, side = partitions(docs.sparkSession), _grid_side(docs)
    sent = docs.mapInPandas(_send(side), "cell long, words binary, pairs binary, counts binary")
    counted = stored_alone(sent.groupBy("cell").applyInPandas(_summed, "cell long, words binary, pairs binary, counts binary"), "pair-counts")
    told, steps, new_dish = counted.mapInPandas(_first_told(ranges), _TOLD), [], DISCOUNT
    for turn in range(BURN_IN + SAMPLES + 1):
        totals = stored_alone(told.groupBy("part").applyInPandas(_answer(ranges, turn, new_dish), _TOTALS), "word-totals")
        sums = {c: x or 0.0 for c, x in totals.agg(*(F.sum(c).alias(c) for c in _SUMS)).first().asDict().items()}
        steps.append((totals, sums))
        new_dish = _new_dish(sums)
        told = counted.groupBy("cell").cogroup(totals.groupBy("cell")).applyInPandas(_next_told(ranges, turn + 1, sums), _TOLD)
    discard(*(totals for totals, _ in steps[:BURN_IN]))
    return counted, steps[BURN_IN:]


def _reply(sums: list[dict]):
    """Each asked pair's probability, and how often each asked word occurs in training."""

    def reply(model: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        own, steps = _Cell(model.iloc[0]), asked[asked["turn"].notna()]
        totals = [_joined(steps[steps["turn"] == turn]) for turn in range(len(sums))]
        p = np.zeros(len(own.pairs))
        for i in range(SAMPLES):
            tables = own.sweep(BURN_IN + i + 1, totals[i], sums[i])
            p += own.predictive(tables, totals[i + 1], sums[i + 1]) / SAMPLES
        p, hashes = np.rint(-STEPS * np.log10(p)), _pair_hash(own.words[own.word], own.before[own.k]) >> np.uint64(64 - ASKED_BITS)
        order, out = np.argsort(hashes), []
        hashes = hashes[order]
        for row in asked[asked["turn"].isna()].itertuples():
            pairs = order[np.searchsorted(hashes, unpacked(row.pairs))]
            out.append((row.chunk, own.number, _planes(p[pairs]), _planes(totals[0][0, _by_first(own.word[pairs])[0]])))
        return pd.DataFrame(out, columns=["chunk", "cell", "scores", "counts"])

    return reply


def _added(side: int, sums: dict):
    """Add up the cells' answers for the texts of a chunk."""

    def add(texts: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        texts, replies = texts.sort_values("place"), replies.sort_values("cell")
        own = _Asked(texts["text"].tolist(), side)
        score, counts = (np.concatenate([_from_planes(x) for x in replies[c]]) for c in ("scores", "counts"))
        if len(score) != len(own.cell):
            raise ValueError("the documents changed while they were scored; store them first")
        count = counts[_by_first(own.words ^ mixed(own.cell.astype(np.uint64)))[1]]
        base = np.log10((count + 1) / (sums["customers"] + sums["distinct"] + 1))
        by_text = {"n_tokens": np.ones(len(score)), "n_known": count > 0, "base_score": base, "score": score / -STEPS}
        return texts[["id", "held_out"]].assign(**{c: np.bincount(own.owner, weights=x[own.at], minlength=len(texts)) for c, x in by_text.items()})

    return add


def scored_documents(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with the log10 probability of its text, learnt from those not held out.

    ``base_score`` is that of single words counted with one added; ``n_known`` tokens occur in
    training, which has ``train_tokens``. ``perplexity`` is that of the text alone. The documents are
    read several times, so they must come from files, not from a shuffle.
    """
    # Ids travel as text, so that ids of any type, null ones too, come back as they were.
    kind, side = docs.schema[doc_id].dataType.simpleString(), _grid_side(docs)
    texts = docs.select(F.col(doc_id).cast("string").alias("id"), held_out.alias("held_out"), F.col(text).alias("text"))
    counted, steps = train(texts)
    asked = texts.mapInPandas(_ask(side), "cell long, chunk long, pairs binary")
    for turn, (totals, _) in enumerate(steps):
        asked = asked.unionByName(totals.drop(*_SUMS).withColumn("turn", F.lit(turn)), allowMissingColumns=True)
    sums = [s for _, s in steps]
    replies = stored_alone(counted.groupBy("cell").cogroup(asked.groupBy("cell")).applyInPandas(
        _reply(sums), "chunk long, cell long, scores binary, counts binary"), "pair-scores")
    discard(counted, *(totals for totals, _ in steps))
    numbered = texts.mapInPandas(_texts, "id string, held_out boolean, text string, chunk long, place long")
    added = numbered.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInPandas(
        _added(side, sums[-1]), "id string, held_out boolean, n_tokens double, n_known double, base_score double, score double")
    return added.select(
        F.col("id").cast(kind).alias(doc_id), "held_out", F.col("n_tokens").cast("long"), F.col("n_known").cast("long"),
        F.lit(int(sums[-1]["customers"])).cast("long").alias("train_tokens"), "base_score", "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))


def perplexity(scored: DataFrame) -> DataFrame:
    """Perplexity of all training texts together and of all held out ones, from ``scored_documents``."""
    return scored.groupBy("held_out").agg(F.pow(F.lit(10.0), -F.sum("score") / F.sum("n_tokens")).alias("perplexity"))
