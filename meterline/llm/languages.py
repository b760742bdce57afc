"""Languages of a document as a mixture, found by expectation-maximisation.

Each language has a distribution over hashed three-letter sequences, counted over all labelled
training texts. A document's sequences are taken as drawn from a mixture of languages; EM
estimates the proportions, and a likelihood penalised for each further language picks the set of
languages. The main language is the one with the largest proportion, which is its score.

Null texts and texts without a letter are ``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 1 << 16
#: Log-likelihood that a further language must add, times the logarithm of the text's length.
PENALTY = 4.0
STEPS = 8


def letter_sequences(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's three-letter sequences, and how often each occurs."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    codes = np.where((codes < 128) & ((codes < 97) | (codes > 122)), 0, codes).astype(np.uint32)
    codes = np.concatenate(([np.uint32(0)], codes, [np.uint32(0)]))
    mixed = (codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77)) * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F)
    mixed = mixed[codes[1:-1] != 0]
    counts = np.bincount((mixed ^ (mixed >> np.uint32(15))) >> np.uint32(16), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found].astype(float)


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"]):
            found, counts = letter_sequences(text)
            total.setdefault(lang, np.zeros(BUCKETS))[found] += counts
    for lang, counts in total.items():
        found = np.flatnonzero(counts)
        yield pd.DataFrame({"lang": lang, "bucket": found, "n": counts[found].astype("int64")})


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages, and for each the chance of every bucket, from all rows with both values."""
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    # At most BUCKETS rows a language reach the driver.
    counts = rows.mapInPandas(_counts, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts["lang"].unique())
    table = np.full((len(names), BUCKETS), 0.1)
    for i, name in enumerate(names):
        own = counts[counts["lang"] == name]
        table[i, own["bucket"]] += own["n"]
    return names, table / table.sum(axis=1, keepdims=True)


def _proportions(chances: np.ndarray, counts: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, float]:
    """Mixture proportions after some EM steps, and the log-likelihood with them."""
    share, n = np.full(len(chances), 1 / len(chances)), counts.sum()
    for _ in range(steps if len(chances) > 1 else 0):
        share = share * (chances @ (counts / (share @ chances))) / n
    return share, float(counts @ np.log(share @ chances))


def language_mixture(found: np.ndarray, counts: np.ndarray, table: np.ndarray) -> dict[int, float]:
    """Proportions of the languages, by row of ``table``, that the penalised likelihood keeps."""
    chances = table[:, found]
    order = np.argsort(-_proportions(chances, counts)[0], kind="stable")
    best, price = None, PENALTY * np.log(counts.sum() + 1)
    for k in range(1, len(order) + 1):
        share, likelihood = _proportions(chances[order[:k]], counts)
        if best is not None and likelihood - price * k <= best[0]:
            break
        best = likelihood - price * k, dict(zip(order[:k].tolist(), share.tolist()))
    return best[1]


def document_languages(docs: DataFrame, model: tuple[list[str], np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``languages`` (the proportion of each language found)."""
    names, table = model

    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            if not t or not names or not any(map(str.isalpha, t)):
                rows.append((UNKNOWN, 0.0, {}))
                continue
            found, counts = letter_sequences(t)
            mix = language_mixture(found, counts, table)
            main = max(mix, key=mix.get)
            rows.append((names[main], min(mix[main], 1.0), {names[i]: share for i, share in mix.items()}))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "languages"])

    predict.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
    found = F.pandas_udf(predict, "lang_pred string, score double, languages map<string, double>")(docs[text])
    whole = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), found.alias("found"))
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("lang_pred", "score", "languages")]
    return whole.select(*kept, "found.*")
