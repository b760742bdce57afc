"""Personal data in texts: patterns, word lists and context vote, and a trained classifier decides.

Spans that match a strict pattern (e-mail and IP addresses, card and phone numbers) are always
reported. Looser patterns propose further spans. For every span labelers vote yes, no or abstain;
expectation-maximisation estimates how reliable each labeler is and how likely each combination
of votes is personal data, and a logistic model fitted to these chances decides on the loose
spans. Everything that grows with the texts runs in built-in functions; only the number of spans
with each combination of votes, a table of bounded size, is fitted on the driver.

A null text counts as empty. Positions count characters from 0, ends are exclusive. Strict
matches are leftmost, longest and don't overlap within a kind; one that fails its test is dropped
and its characters aren't searched again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

KINDS = ("email", "ip", "card", "phone")

#: Patterns by kind. Possessive quantifiers and looking back keep them linear in the text.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[\[(](?:at|AT|@)[\])] ?[A-Za-z0-9-]++(?: ?[\[(.](?:dot|DOT)?[\])]? ?[A-Za-z0-9-]++){1,4}",
    "phone": r"(?<![0-9A-Za-z+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ /-])[0-9]{3,4}[ -][0-9]{3,5}(?![0-9.-])",
}
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

#: Common ends of host names, and words that announce each kind in English, German, French and Spanish.
HOST_ENDS = r"(?i)(?:com|org|net|edu|gov|info|io|eu|uk|de|fr|es|at|ch)$"
CUES = {
    "email": r"(?i)(?:mail|contact|kontakt|write|schreib|correo|courriel|adresse?)\W*$",
    "ip": r"(?i)(?:ip|host|server|address|adresse|client)\W*$",
    "card": r"(?i)(?:card|karte|carte|tarjeta|visa|mastercard|amex)\W*$",
    "phone": r"(?i)(?:phone|call|tel|telefon|mobile|fax|handy|appel\w*|llam\w*)\W*$",
}
#: Characters before a span that count as its context.
CONTEXT = 24
LABELERS = ("pattern", "list", "cue", "shape", "attached")


def _matches(text: Column, kind: str, pattern: str, strict: bool) -> Column:
    """Each match with the length and the end of the text between it and the match before."""
    between = F.transform(F.split(text, pattern, -1), lambda g: F.struct(
        F.length(g).alias("gap"), F.substring(g, -CONTEXT, CONTEXT).alias("before")))
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    both = F.zip_with(between, hits, lambda b, h: F.struct(
        F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), b.gap.alias("gap"), b.before.alias("before"), h.alias("hit")))
    # Most texts hold no match at all; this test spares them the rest.
    return F.when(text.rlike(pattern), F.filter(both, lambda m: m.hit.isNotNull()))


def _valid() -> Column:
    digits = F.regexp_replace("hit", "[^0-9]", "")
    n = F.length(digits)
    return (F.when(~F.col("strict") | (F.col("kind") == "email"), True)
            .when(F.col("kind") == "ip", F.col("hit").rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"))
            .when(F.col("kind") == "card", n.between(13, 19) & F.call_function("luhn_check", digits))
            .otherwise(n.between(9, 15)))


def _votes() -> list[Column]:
    """Votes of the labelers in order: 1 yes, -1 no, 0 abstain."""
    digits = F.regexp_replace("hit", "[^0-9]", "")
    kind, hit, before = F.col("kind"), F.col("hit"), F.col("before")
    listed = (F.when(kind == "email", F.when(F.regexp_replace(hit, r"[\])]$", "").rlike(HOST_ENDS), 1).otherwise(-1))
              .when(kind == "card", F.when(digits.rlike("^(?:3[47]|4|5[1-5]|2[2-7]|6)"), 1).otherwise(-1))
              .when(kind == "ip", F.when(hit.rlike(r"^(?:0|127|2[2-5][0-9])\."), -1).otherwise(1)).otherwise(0))
    cue = F.lit(0)
    for name, words in CUES.items():
        cue = F.when((kind == name) & before.rlike(words), 1).otherwise(cue)
    shape = (F.when(kind == "phone", F.when(F.length(digits).between(10, 13), 1).otherwise(-1))
             .when(kind == "card", F.when(F.length(digits).between(15, 16), 1).otherwise(-1)).otherwise(0))
    attached = F.when(before.rlike(r"[\p{L}\p{N}_=#/$]$"), -1).otherwise(0)
    return [F.when(F.col("strict"), 1).otherwise(0), listed, cue, shape, attached]


def find_spans(docs: DataFrame, doc_id: str, text: str) -> tuple[DataFrame, DataFrame]:
    """The numbered input rows, and one row for each span with its votes."""
    body = F.coalesce(F.col(text), F.lit(""))
    found = [_matches(body, k, p, strict) for table, strict in ((STRICT, True), (LOOSE, False)) for k, p in table.items()]
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id), *(m.alias(f"m{i}") for i, m in enumerate(found))), "matches")
    each = None
    for i in range(len(found)):
        part = rows.where(F.col(f"m{i}").isNotNull()).select("row", F.posexplode(f"m{i}").alias("i", "m")).select("row", "i", "m.*")
        each = part if each is None else each.unionByName(part)
    so_far = Window.partitionBy("row", "kind", "strict").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    spans = (each.withColumn("end", F.sum(F.col("gap") + F.length("hit")).over(so_far))
             .withColumn("start", F.col("end") - F.length("hit")).where(_valid())
             .select("row", "kind", "strict", "start", "end", F.array(*_votes()).alias("votes")))
    return rows.select("row", doc_id), spans


def estimate(votes: np.ndarray, counts: np.ndarray, steps: int = 50) -> np.ndarray:
    """The chance that each combination of votes is personal data, by expectation-maximisation.

    Labelers are taken as independent given the truth; their reliabilities, the chances of each
    vote for true and for false spans, start in favour of the votes and are then estimated.
    """
    chance = 1 / (1 + np.exp(-votes.sum(axis=1).astype(float)))
    for _ in range(steps):
        log = np.zeros((2, len(votes)))
        for truth, weight in enumerate((counts * (1 - chance), counts * chance)):
            log[truth] += np.log((weight.sum() + 1) / (counts.sum() + 2))
            for column in votes.T:
                for vote in (-1, 0, 1):
                    prior = 1.0 + (vote == (1 if truth else -1))
                    log[truth, column == vote] += np.log((weight[column == vote].sum() + prior) / (weight.sum() + 4))
        chance = 1 / (1 + np.exp(np.clip(log[0] - log[1], -30, 30)))
    return chance


def fit_classifier(votes: np.ndarray, counts: np.ndarray, chance: np.ndarray, steps: int = 500) -> np.ndarray:
    """Weights of a logistic model (bias first) of the chances, over the votes of all spans."""
    x = np.column_stack([np.ones(len(votes)), votes == 1, votes == -1]).astype(float)
    weights, share = np.zeros(x.shape[1]), counts / max(counts.sum(), 1)
    for _ in range(steps):
        miss = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - chance
        weights -= 2.0 * (x.T @ (share * miss) + 1e-4 * weights)
    return weights


def _accepted(weights: np.ndarray) -> Column:
    score = F.lit(float(weights[0]))
    n = len(LABELERS)
    for i in range(n):
        vote = F.col("votes")[i]
        score = score + F.when(vote == 1, float(weights[1 + i])).when(vote == -1, float(weights[1 + n + i])).otherwise(0.0)
    return score > 0


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, strict spans by kind, their digest, and all spans as text.

    ``spans`` lists kind:start:end by kind (e-mail, IP, card, phone), then start.
    ``base_sha256`` is the digest of the same list of the strict spans alone.
    """
    rows, spans = find_spans(docs, doc_id, text)
    spans = stored(spans, "spans")
    # At most 3 ** labelers combinations.
    table = spans.groupBy("votes").count().orderBy("votes").collect()
    votes = np.array([r.votes for r in table], int).reshape(-1, len(LABELERS))
    counts = np.array([r["count"] for r in table], float)
    weights = fit_classifier(votes, counts, estimate(votes, counts))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct(order.alias("order"), "start", "end", "kind", "strict")
    by_row = spans.where(F.col("strict") | _accepted(weights)).groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("all"))
    listed = lambda a: F.array_join(F.transform(a, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    found = by_row.withColumn("base", F.filter("all", lambda s: s.strict)).withColumn("all", F.filter("all", lambda s: s.strict | ~F.exists(
        "base", lambda b: (b.start < s.end) & (s.start < b.end))))
    count = lambda kind: F.coalesce(F.size(F.filter("base", lambda s: s.kind == kind)), F.lit(0)).cast("bigint").alias(f"n_{kind}")
    return rows.join(found, "row", "left").select(
        doc_id, *(F.when(F.col("base").isNull(), F.lit(0).cast("bigint")).otherwise(count(k)).alias(f"n_{k}") for k in KINDS),
        F.sha2(F.coalesce(listed("base"), F.lit("")), 256).alias("base_sha256"), F.coalesce(listed("all"), F.lit("")).alias("spans"))
