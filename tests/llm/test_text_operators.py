"""Text operators against plain restatements, on small made-up texts with odd rows among them."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from meterline.llm import (exact_dedup, fingerprints, language_model, languages, mixing, near_dedup, packing,
                           personal_data, substring_dedup, toxicity)

# All texts, addresses and numbers here are made up for the tests.
# "row" is an extra column whose name some operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string"
SPACE = r"[\x20\x09-\x0D]+"


def _texts():
    """Invented word salad: copies, near copies, shared passages, empty, null and odd white space."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, base = text(40), text(120).split()
    out = [None, None, "", "  \n", "one", "One two three", text(3), text(3000)]
    for i in range(30):
        near = list(base)
        near[rng.randrange(120)] = f"new{i}"
        out += [" ".join(near), text(30) + "\n" + passage + " " + text(rng.randint(0, 30)), text(rng.randint(1, 60))]
    return out + [out[8], out[8].replace(" ", "\t", 3), "x@a.org, +1 (555) 123-4567, 4111 1111 1111 1111, 10.0.0.256, 1.2.3.4"]


@pytest.fixture(scope="module")
def rows():
    made = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), "x") for i, t in enumerate(_texts())]
    return made + [(None, "no id at all", None, "s1", 12, "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _words(text):
    return (text or "").encode().split()


def test_exact_copies(docs, rows):
    key = lambda t: hashlib.sha256(re.sub(SPACE, " ", t or "").encode()).hexdigest()
    groups = collections.defaultdict(list)
    for i, t, *_ in rows:
        groups[key(t)].append(i)
    smallest = lambda ids: min(ids, key=lambda i: (i is None, i or 0))
    want = {(i, smallest(g), len(g), i == smallest(g), k) for k, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_dedup.copy_groups(docs).collect()} == want
    kept = exact_dedup.drop_copies(docs.union(docs)).collect()  # every row twice
    assert sorted(str(r.doc_id) for r in kept) == sorted(str(smallest(g)) for g in groups.values())


def test_near_copies(docs, rows):
    sets = {i: {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if (w := [x.lower() for x in _words(t)]) else set() for i, t, *_ in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {i: new if g == old else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_copies(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_repeated_passages(docs, rows):
    first, want = {}, {}
    for i, t, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        w = _words(t)
        gone = [False] * len(w)
        for j in range(len(w) - 12):
            if first.setdefault(tuple(w[j:j + 13]), i) != i:
                gone[j:j + 13] = [True] * 13
        want[i] = (len(w), sum(gone), b" ".join(x for x, g in zip(w, gone) if not g).decode())
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in substring_dedup.without_repeats(docs).collect()} == want


def test_backward_search_finds_all_places():
    text = np.random.default_rng(1).integers(1, 4, 500)
    index = substring_dedup.FMIndex(np.append(text, 0))
    at = np.arange(0, 480)
    low, high = index.search((text[at + j] for j in range(5, -1, -1)), len(at))
    for i in at[::37]:
        places = [j for j in range(495) if (text[j:j + 6] == text[i:i + 6]).all()]
        assert sorted(index.order[low[i]:high[i]]) == places


def test_packing_leaves_no_gaps(docs, rows):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.packed_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    ids, places = collections.defaultdict(list), collections.defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sum(places[p.sequence_id])
        places[p.sequence_id].append(p.length)
    for p in sorted(pieces, key=lambda p: p.piece):
        ids[p.doc_id] += p.ids
    assert dict(ids) == {i: exact.encode(t or "", add_special_tokens=False).ids + [2] for i, t, *_ in rows}
    assert max(map(sum, places.values())) <= 1024 and len(places) <= sum(p.length for p in pieces) / 1024 + 2


def test_packed_ids_are_unpacked_a_batch_at_once():
    made = [[1, 65_000, 2], [], [7], list(range(1024))]
    for kind in ("<u2", "<u4"):
        packed = pa.array([np.array(ids, kind).tobytes() for ids in [[9, 9], *made]])
        assert packing.unpacked_ids(packed[1:], kind).to_pylist() == made
        assert packing.unpacked_ids(packed[:0], kind).to_pylist() == []


def test_mixture_does_not_depend_on_partitions(spark, docs):
    taken = lambda: sorted((str(r.doc_id), r.size, r.taken) for r in mixing.words_taken(docs.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))).collect())
    first, before = taken(), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        assert taken() == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_mixture_meets_targets(docs, rows):
    source, size = {r[0]: r[3] for r in rows}, {r[0]: len(_words(r[1])) for r in rows}
    taken, target = collections.Counter(), {}
    for r in mixing.words_taken(docs).collect():
        assert r["size"] == size[r.doc_id] and r.taken <= 2 * r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    mixed = mixing.mixed_documents(docs).collect()
    assert sum(len(_words(r.text)) for r in mixed) == sum(taken.values()) and mixed[0].row == "x"


def test_personal_data(docs):
    found = {r.doc_id: r for r in personal_data.personal_data(docs).collect()}
    r = max(found.items(), key=lambda x: x[0] or 0)[1]
    assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == (1, 1, 1, 1)
    assert r.spans == "email:0:7,ip:61:68,card:28:47,phone:9:26"


def test_very_long_numbers_are_no_cards(spark):
    long = spark.createDataFrame([(1, "7 " * 200_000 + "x 4111 1111 1111 1111"), (2, "1" * 300_000), (3, "1." * 100_000)], "doc_id long, text string")
    assert {r.doc_id: (r.n_card, r.n_phone) for r in personal_data.personal_data(long).collect()} == {1: (1, 0), 2: (0, 0), 3: (0, 0)}


def test_fingerprints_estimate_common_sequences(spark):
    words = [f"w{i}" for i in range(600)]
    pairs = [(" ".join(words), " ".join(words[:600 - k] + [f"v{i}" for i in range(k)]), k) for k in (0, 60, 200, 600)]
    df = spark.createDataFrame(pairs, "a string, b string, k int")
    like = df.select("k", fingerprints.likeness(fingerprints.fingerprint(df.a), fingerprints.fingerprint(df.b)).alias("l")).collect()
    for r in like:
        assert abs(r.l - (596 - r.k) / (596 + r.k) * (r.k < 600)) < 0.15


def test_languages_and_toxicity(spark):
    rng = random.Random(3)
    syllables = {"aa": ["ba", "ke", "ti"], "bb": ["zu", "ro", "mi"]}  # two made-up languages
    rows = []
    for i in range(200):
        lang = "aa" if i % 2 else "bb"
        text = " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(40)) + (" vilebad" if i % 5 == 0 else "")
        rows.append((i, text, lang, "s", len(text), "x"))
    df = spark.createDataFrame(rows, SCHEMA)
    got = languages.document_languages(df, languages.train(df.where("doc_id < 100"))).where("doc_id >= 100").collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in got)
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(100)], "doc_id long, quality int, toxic int")
    grades = toxicity.severity_grades(labels)
    assert all(r.toxic == (r.doc_id % 5 == 0) for r in toxicity.graded_documents(df, grades).collect())


def test_language_model_counts_and_beats_single_words(docs, rows):
    from pyspark.sql import functions as F

    counts = collections.Counter(w for r in rows for w in [x.lower() for x in _words(r[1])] + [None])
    total = sum(counts.values())
    out = language_model.scored_documents(docs, F.lit(False)).collect()
    assert len(out) == len(rows) and all(r.train_tokens == total and r.n_known == r.n_tokens for r in out)
    want = {r[0]: sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in [x.lower() for x in _words(r[1])] + [None]) for r in rows}
    assert all(r.base_score == pytest.approx(want[r.doc_id]) for r in out)
    assert sum(r.score for r in out) > sum(r.base_score for r in out)


def test_language_model_tells_every_word_before(spark):
    from pyspark.sql import functions as F

    # Made-up texts in which each of 200 words has only one successor.
    cycle = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join((cycle[i:] + cycle[:i]) * 5)) for i in range(40)]
    out = language_model.scored_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 7 == 2).collect()
    assert len(out) == 40 and all(-0.05 < r.score / r.n_tokens < 0 for r in out)


def test_language_model_on_texts_not_learnt_from(spark, docs, rows):
    from pyspark.sql import functions as F

    held_out = lambda i: i is not None and i % 3 == 2
    extra = [(1000 + 3 * i + 2, "never seen before") for i in range(2)]
    all_rows = [(r[0], r[1]) for r in rows] + extra
    df = docs.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    tokens = lambda t: [w.lower() for w in _words(t)] + [None]
    counts = collections.Counter(w for i, t in all_rows if not held_out(i) for w in tokens(t))
    total = sum(counts.values())
    scored = language_model.scored_documents(df, F.coalesce(F.col("doc_id") % 3 == 2, F.lit(False)))
    got = {r.doc_id: r for r in scored.collect()}
    assert len(got) == len(all_rows)
    for i, t in all_rows:
        r, own = got[i], tokens(t)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out(i), len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert r.perplexity == pytest.approx(10 ** (-r.score / r.n_tokens))
    assert any(r.n_known < r.n_tokens for r in got.values())
    both = {r.held_out: r.perplexity for r in language_model.perplexity(scored).collect()}
    assert 1 < both[False] < both[True]


def test_language_model_gives_probabilities(spark):
    from pyspark.sql import functions as F

    # Made-up texts of few words. Scores of texts of up to two words tell the chances of every word
    # after every other one, up to factors by word. These leave the largest eigenvalue as it is,
    # and that is 1 if the chances after each word add up to 1.
    words, rng = ["", *"abcdefg", "unseen"], random.Random(3)
    learnt = [(7 * i, " ".join(rng.choices(words[1:-1], [40, 20, 10, 5, 5, 2, 1], k=200))) for i in range(20)]
    asked = [(7 * (9 * i + j) + 2, f"{u} {w}") for i, u in enumerate(words) for j, w in enumerate(words)]
    df = spark.createDataFrame(learnt + asked, "doc_id long, text string")
    out = {r.doc_id: r.score for r in language_model.scored_documents(df, F.col("doc_id") % 7 == 2).collect()}
    score = np.array([[out[7 * (9 * i + j) + 2] for j in range(9)] for i in range(9)])
    chances = 10 ** np.vstack([score[:1], np.column_stack([np.zeros(8), score[1:, 1:] - score[1:, :1]])])
    assert max(abs(np.linalg.eigvals(chances))) == pytest.approx(1, abs=1e-4)


def test_empty_tables(spark):
    from pyspark.sql import functions as F

    none = spark.createDataFrame([], SCHEMA)
    grades = spark.createDataFrame([], "doc_id long, grade int")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    for made in (lambda: exact_dedup.copy_groups(none), lambda: near_dedup.near_copies(none), lambda: substring_dedup.without_repeats(none),
                 lambda: packing.packed_documents(none, ranks), lambda: mixing.words_taken(none), lambda: personal_data.personal_data(none),
                 lambda: fingerprints.compared_with_edits(none), lambda: toxicity.graded_documents(none, grades),
                 lambda: languages.document_languages(none, languages.train(none)), lambda: language_model.scored_documents(none, F.lit(False))):
        assert made().collect() == []
