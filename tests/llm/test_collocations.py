"""Collocations against plain counting of all phrases."""

import random
import re
from collections import Counter

from meterline.llm.collocations import collocations

SCHEMA = "text string, lang string"


def by_counting(rows, min_count, top=2000):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for i in range(len(words)):
                for j in range(i + 1, min(i + 5, len(words)) + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:j])] += 1
    found = {}
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        rows = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 100 * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            found[lang, rank] = (phrase.decode(), -a, l, r, totals[lang], -score)
    return found


def mined(spark, rows, schema=SCHEMA, **options):
    return {(r["lang"], r["rank"]): (r["phrase"], r["a"], r["l"], r["r"], r["n"], r["score"])
            for r in collocations(spark.createDataFrame(rows, schema), **options).collect()}


def test_equals_plain_counting(spark):
    draw = random.Random(8)
    words = ["new", "York", "city", "of", "the", "Été", "x-y", " ", "cab", "ß"]
    text = lambda: "".join(draw.choice(words[: draw.randint(2, 10)]) + draw.choice([" "] * 8 + [". ", "\t", "\n", ",", "  "]) for _ in range(draw.randint(0, 60)))
    rows = [(text(), draw.choice(["en", "fr", None])) for _ in range(300)] + [(None, "en"), ("", "de"), ("cab", "de"), ("cab cab " * 5000, "en")]
    rows += rows[:20]
    for options in (dict(min_count=5), dict(min_count=30, top=7)):
        expected = by_counting(rows, **options)
        assert expected and mined(spark, rows, **options) == expected


def test_empty_table_and_clashing_columns(spark):
    assert mined(spark, []) == {}
    rows = [("a b", "en", "c", 1)] * 3
    assert mined(spark, rows, SCHEMA + ", w1 string, n int", min_count=3) == {("en", 1): ("a b", 3, 3, 3, 6, 2000)}
