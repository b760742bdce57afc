"""Severity of toxic language by cumulative-link ordinal regression on sparse text features.

Features are the distinct words of a document and their first four and five letters, which catch
inflected forms. One weight vector serves all grades; ordered thresholds cut its score into
grades. The expected severity is the sum of the chances of reaching each grade.

The model is fitted on at most ``SAMPLE`` labelled documents; every document is scored by all its
text. A null text counts as empty. Without labels above grade 0 every severity is 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that the model is fitted on, at most, and features that it keeps.
SAMPLE = 20_000
FEATURES = 1000
#: From this chance of any toxicity on, a document counts as toxic.
TOXIC = 0.5

_LETTERS = re.compile(r"[^\W\d_]+")


def text_features(text: str | None) -> set[str]:
    words = set(_LETTERS.findall((text or "").lower()))
    return words | {w[:4] + "*" for w in words if len(w) > 4} | {w[:5] + "*" for w in words if len(w) > 5}


def severity_grades(labels: DataFrame) -> DataFrame:
    """Grades from yes-or-no labels: 0 not toxic, 1 toxic, 2 toxic and of low quality."""
    low = F.coalesce((F.col("quality") == 0).cast("int"), F.lit(0))
    return labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(
        F.max(F.when(F.col("toxic") == 0, 0).otherwise(1 + low)).alias("grade"))


@dataclass
class OrdinalModel:
    """Weights by feature, and the score from which each grade above 0 is likelier than not."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def chances(self, texts) -> np.ndarray:
        """For each text the chances of reaching each grade above 0."""
        weights = self.weights
        score = [sum(map(weights.__getitem__, text_features(t) & weights.keys())) for t in texts]
        return 1 / (1 + np.exp(np.clip(self.thresholds - np.array(score).reshape(-1, 1), -30, 30)))


def fit_ordinal(x: np.ndarray, grade: np.ndarray, steps: int = 400, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that maximise the likelihood of the grades (0, 1, ...)."""
    top = int(grade.max(initial=0))
    if not top:
        return np.zeros(x.shape[1]), np.full(1, 30.0)
    # Thresholds are the first one and the logarithms of the gaps between them.
    p = np.concatenate([np.zeros(x.shape[1]), [2.0], np.zeros(top - 1)]).astype("float32")
    m, v, k = np.zeros_like(p), np.zeros_like(p), x.shape[1]
    for step in range(1, steps + 1):
        cuts = np.concatenate([[p[k]], p[k] + np.cumsum(np.exp(p[k + 1:]))])
        reach = 1 / (1 + np.exp(np.clip(cuts - (x @ p[:k])[:, None], -30, 30)))  # P(grade > j)
        edges = np.column_stack([np.ones(len(x)), reach, np.zeros(len(x))])
        at = np.arange(len(x))
        chance = np.maximum(edges[at, grade] - edges[at, grade + 1], 1e-9)
        slope = edges * (1 - edges)
        by_score = -(slope[at, grade] - slope[at, grade + 1]) / chance / len(x)
        by_cut = np.zeros(top)
        for j in range(top):  # a cut bounds the grades j from above and j + 1 from below
            by_cut[j] = (((grade == j + 1) * 1.0 - (grade == j)) * slope[:, j + 1] / chance).sum() / len(x)
        gaps = [by_cut[j:].sum() * np.exp(p[k + j]) for j in range(1, top)]
        g = np.concatenate([x.T @ by_score.astype("float32") + decay * p[:k], [by_cut.sum()], gaps])
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        p = (p - 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)).astype("float32")
    return p[:k], np.concatenate([[p[k]], p[k] + np.cumsum(np.exp(p[k + 1:]))])


def _feature_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen = Counter(), Counter()
    for batch in batches:
        for text, grade in zip(batch["text"], batch["grade"]):
            seen[grade > 0].update(text_features(text))
    for toxic in filter(seen.__getitem__, (0, 1)):
        yield pd.DataFrame({"feature": list(seen[toxic]), "toxic": toxic, "n": list(seen[toxic].values())})


def train(docs: DataFrame, grades: DataFrame, doc_id: str = "doc_id", text: str = "text",
          sample: int = SAMPLE, features: int = FEATURES) -> OrdinalModel:
    """Fit the model on the texts of at most ``sample`` graded documents, picked by a hash of the id."""
    picked = grades.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select(F.col("doc_id").alias("_id"), "grade")
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text"))
    rows = texts.join(F.broadcast(picked), "_id").select("text", "grade")
    toxic = F.sum(F.col("n") * F.col("toxic"))
    clean = F.sum(F.col("n") * (1 - F.col("toxic")))
    # How far a feature's share of toxic documents departs from chance, in standard errors.
    share = picked.agg(F.avg((F.col("grade") > 0).cast("double"))).first()[0] or 0.0
    known = (rows.mapInPandas(_feature_counts, "feature string, toxic int, n long").groupBy("feature")
             .agg(toxic.alias("bad"), (toxic + clean).alias("n"))
             .select("feature", (F.abs(F.col("bad") - share * F.col("n")) / F.sqrt(F.col("n") + 5)).alias("strength"))
             .orderBy(F.desc("strength"), "feature").limit(features))
    names = [r.feature for r in known.collect()]
    column = {f: i for i, f in enumerate(names)}

    def active(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sorted(column[f] for f in text_features(t) & column.keys()) for t in batch["text"]]
            yield pd.DataFrame({"active": found, "grade": batch["grade"]})

    train_rows = rows.mapInPandas(active, "active array<int>, grade int").collect()
    x = np.zeros((len(train_rows), len(names)), "float32")
    for i, r in enumerate(train_rows):
        x[i, r.active] = 1
    weights, thresholds = fit_ordinal(x, np.array([r.grade for r in train_rows], int))
    return OrdinalModel({f: float(w) for f, w in zip(names, weights) if abs(w) > 1e-3}, thresholds)


def severity(model: OrdinalModel, text: str = "text") -> Column:
    """A struct of ``severity`` (expected grade) and ``toxic_chance`` for a text column."""

    def scores(texts: pd.Series) -> pd.DataFrame:
        chances = model.chances(texts)
        return pd.DataFrame({"severity": chances.sum(axis=1), "toxic_chance": chances[:, 0]})

    scores.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
    return F.pandas_udf(scores, "severity double, toxic_chance double")(F.col(text))


def graded_documents(docs: DataFrame, grades: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, ``severity``, ``toxic_chance`` and ``toxic``."""
    scored = docs.select(F.col(doc_id), severity(train(docs, grades, doc_id, text), text).alias("s"))
    return scored.select(doc_id, "s.severity", "s.toxic_chance", (F.col("s.toxic_chance") >= TOXIC).alias("toxic"))


def drop_toxic(docs: DataFrame, grades: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that count as toxic, all columns unchanged."""
    chance = severity(train(docs, grades, doc_id, text), text)
    whole = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), chance.alias("s"))
    return whole.where(F.col("s.toxic_chance") < TOXIC).select("doc.*")
