"""Source comparison, phrase mining and vector search against plain versions."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from spamsift.llm import collocations, divergence, neighbours

PLAIN = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


@pytest.fixture(scope="session")
def prose(spark, odd_docs):
    """Texts made up for the test, of few words, with phrases that often recur, besides the odd documents."""
    draw = random.Random(4)
    name = lambda: draw.choice(["the", "The", "cat", "sat", "élan", "on", "mat", "rare" + "abcdefgh"[draw.randrange(8)], "new york city", "x-ray"])
    rows = [(i, "".join(name() + draw.choice([" ", " ", " ", "\t ", ". ", "\n"]) for _ in range(draw.randrange(80))),
             draw.choice(["en", "fr", None]), draw.choice(["a", "b", "é", None])) for i in range(150)]
    rows += [(900, "word " * 300_000, "en", "long"), (901, None, "xx", "a"), (902, " . ", "xx", "b"), *[(903 + i, "same few words", "yy", "only") for i in range(4)]]
    odd = [(r.doc_id + 2000, r.text, r.lang, f"s{r.doc_id % 2}") for r in odd_docs.collect()]
    return spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, source string").withColumn("n", divergence.F.lit("clash"))


def plain_divergence(rows, top):
    used, documents = defaultdict(Counter), defaultdict(Counter)
    for r in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (r.text or "").translate(PLAIN))
        used[r.lang or "", r.source or ""].update(terms)
        documents[r.lang or ""].update(set(terms))
    gap = lambda p, q: (p - q) ** 2 // q
    for (lang, source), mine in used.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]
        total = sum((c for (other, _), c in used.items() if other == lang), Counter())
        shares = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[t] for t in kept) + len(kept)) for t in kept}
        p, q = shares(mine), shares(total)
        pairs = [(-sum(gap(p[t], r[t]) for t in kept), other.encode()) for (of, other), c in used.items()
                 if of == lang and other != source for r in [shares(c)]]
        terms = [(-gap(p[t], q[t]), t.encode()) for t in kept if mine[t] and p[t] > q[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            yield from ((lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found))


@pytest.mark.parametrize("salt", [1 << 17, 7])
def test_source_divergence_matches_sums_over_terms(prose, monkeypatch, salt):
    monkeypatch.setattr(divergence, "_SALT_TERMS", salt)
    found = [tuple(r) for r in divergence.source_divergence(prose, top_terms=5).collect()]
    assert sorted(found) == sorted(plain_divergence(prose.collect(), 5))


def test_shares_of_very_large_counts_are_exact(spark):
    rows = [(n, total) for total in (1, 7, 10**15 + 37) for n in (1, total // 3 + 1, total)]
    n, total = divergence.F.col("n"), divergence.F.col("total")
    found = spark.createDataFrame(rows, "n long, total long").select("n", "total", divergence.share(n, total).alias("p")).collect()
    assert all(r.p == 1 + 10**9 * r.n // r.total for r in found)


def plain_collocations(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for r in rows:
        lang = "und" if r.lang is None else r.lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (r.text or "").translate(PLAIN)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            counts[lang].update(tuple(found[i:i + n]) for n in range(1, 6) for i in range(len(found) - n + 1))
    for lang, c in counts.items():
        often = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        held = {p[i:i + n] for p, a in often.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if a >= often[p[i:i + n]]}
        ranked = []
        for p, a in often.items():
            if p not in held:
                score, k = min((1000 * a * words[lang] // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        yield from ((lang, i + 1, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top]))


@pytest.mark.parametrize("sample", [0.1, 1.0])
def test_collocations_match_counts_of_all_phrases(prose, monkeypatch, sample):
    # Whatever the sample proposes, the result is the same.
    monkeypatch.setattr(collocations, "SAMPLE", sample)
    found = [tuple(r) for r in collocations.collocations(prose, min_count=12, top=40).collect()]
    assert sorted(found) == sorted(plain_collocations(prose.collect(), 12, 40))


def test_coinciding_marks_change_no_phrase(prose, monkeypatch):
    want = sorted(collocations.frequent_phrases(prose, 12).collect())
    monkeypatch.setattr(collocations, "_LEAST_POWER", 6)
    monkeypatch.setattr(collocations, "_MOST_POWER", 6)
    assert sorted(collocations.frequent_phrases(prose, 12).collect()) == want


@pytest.fixture(scope="session")
def vectors(spark):
    draw = np.random.default_rng(3)
    found = draw.normal(size=(20, 8))[draw.integers(0, 20, 3000)] + draw.normal(size=(3000, 8)) * 0.4
    rows = [(i, x.tolist()) for i, x in enumerate(found)]
    # A vector with very many copies, one row twice, and vectors that take no part.
    rows += [(5000 + i, rows[50][1]) for i in range(1000)] + [rows[100]]
    rows += [(9000, None), (9050, [0.0] * 8), (9100, [None] + [1.0] * 7), (9150, [float("nan")] * 8), (9200, [float("inf")] * 8), (9250, []), (9300, [1.0])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", divergence.F.lit("clash"))


@pytest.mark.parametrize("block", [20_000, 30])
def test_nearest_vectors_are_mostly_the_true_ones(vectors, monkeypatch, block):
    monkeypatch.setattr(neighbours, "_BLOCK", block)
    found = defaultdict(list)
    for r in neighbours.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    sound = {r.vec_id: np.array(r.embedding) for r in vectors.where("vec_id < 9000").collect()}
    ids, unit = np.array(list(sound)), np.stack([x / np.linalg.norm(x) for x in sound.values()])
    assert set(found) == {i for i in sound if i % 50 == 0}
    hits = 0
    for query, rows in found.items():
        cosine = np.round(unit @ unit[ids == query][0], 12)
        cosine[ids == query] = -9
        order = np.lexsort((ids, -cosine))[:5]
        hits += len({i for i, _ in rows} & set(ids[order].tolist()))
        assert len(rows) == 5 and all(abs(score - cosine[ids == i][0]) < 1e-11 for i, score in rows)
    assert hits >= 0.9 * 5 * len(found)
    assert [i for i, _ in found[50]] == [5000, 5001, 5002, 5003, 5004]


def test_few_vectors_and_empty_tables(spark, vectors, no_docs):
    few = vectors.where("vec_id < 3")
    assert sorted((r.query_id, r.vec_id) for r in neighbours.nearest_vectors(few, few).collect()) == [(i, j) for i in range(3) for j in range(3) if i != j]
    assert neighbours.nearest_vectors(few.where("false"), few.where("false")).collect() == []
    assert neighbours.nearest_vectors(few, few.where("false")).collect() == []
    empty = no_docs.withColumn("source", divergence.F.lit("a"))
    assert divergence.source_divergence(empty).collect() == [] and collocations.collocations(empty).collect() == []
