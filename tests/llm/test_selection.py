"""Url verdicts, importance resampling and vector codes against brute force, on small rows made up here."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from punctuality.llm.importance import highest_cutoff, ranked, resample
from punctuality.llm.url_filters import build_cascade, digests, judge_urls
from punctuality.llm.vector_codes import codebook_digest, compress_vectors

WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LOWER = {i: i + 32 for i in range(65, 91)}


def test_a_cascade_is_exact_for_all_keys_asked_for(spark):
    keys = [f"host{i}.example/" for i in range(3000)]
    listed = keys[::7] + ["never.asked/"]

    def table(names):
        return spark.createDataFrame(digests(names).view(np.int64).tolist(), "first long, second long")

    # So many keys pass by mistake that several levels are needed.
    cascade = build_cascade(table(listed), table(keys), len(keys), mistaken=0.5)
    assert len(cascade.levels) > 3
    assert cascade.has(digests(keys)).tolist() == [key in set(listed) for key in keys]


@pytest.mark.parametrize("keys_at_once", [4_000_000, 2])
def test_the_longest_rule_decides(spark, keys_at_once):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/en/x", "block"), ("example.com", "", "block")]
    rules += [("org", "/fr/", "allow"), ("org", "/fr/", "block"), ("Example.ORG", "/fr/a", "allow")]
    hosts = ["net", "EXAMPLE.net", "a.example.net", "myexample.net", "example.com", "b.example.com", "example.org", "com", "org", "x.org:80", "..net"]
    paths = ["", "/", "/en/", "/en/x?q=/", "/en", "/fr/abc#top", "/fr/", "?/en/", "/EN/"]
    urls = [f"https://{host}{path}" for host in hosts for path in paths]
    urls += [None, "", "example.net/en/", "http://", "x://y://net/", "http://net/" + "a" * 50_000, "http://" + "a." * 5000 + "net/", urls[3]]
    table = spark.createDataFrame([(i, url, "clash") for i, url in enumerate(urls)], "page_id long, url string, rule string")
    found = {r.page_id: r for r in judge_urls(table, spark.createDataFrame(rules, "host string, path string, verdict string"), keys_at_once=keys_at_once).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (parts[1].translate(LOWER), parts[2]) if parts else ("", "")
        fits = [(h.lower() + p, len(h), v) for h, p, v in rules if f".{host}".endswith(f".{h.lower()}") and path.startswith(p)]
        best = max(fits, key=lambda rule: (len(rule[0]), rule[1]), default=(None, 0, "allow"))
        verdict = "block" if any(rule[0] == best[0] and rule[2] == "block" for rule in fits) else best[2]
        assert (found[i].host, found[i].path, found[i].rule, found[i].verdict) == (host, path, best[0], verdict), url


def test_urls_without_rules_and_rules_without_urls(spark):
    rules = spark.createDataFrame([("net", "/", "block")], "host string, path string, verdict string")
    urls = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    assert judge_urls(urls.limit(0), rules).count() == 0
    assert [r.verdict for r in judge_urls(urls, rules.limit(0), default="block").collect()] == ["block"]


def features(text):
    words = re.findall(WORDS, (text or "").translate(LOWER))
    runs = [" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
    return words, [zlib.crc32(run.encode()) % 10000 for run in runs]


def test_resampling_draws_the_highest_scores(spark):
    chosen = random.Random(3)
    vocabulary = ["Alpha", "beta", "gamma-ray", "über", "x" * 70, "7", "delta", "eps", "zeta", "eta"]
    texts = [" ".join(chosen.choices(vocabulary, k=chosen.randint(0, 60))) for _ in range(400)]
    texts += [None, "", "\n", "é" * 5000, " ".join(vocabulary * 900)]
    rows = [(i * 3, text, 1, "clash") for i, text in enumerate(texts)]
    rows += [rows[5], (None, texts[7], 1, "clash")]
    target = ["alpha beta alpha", None, "delta 7 über"]
    documents = spark.createDataFrame(rows, "doc_id long, text string, rank int, score string").repartition(4)
    goal = spark.createDataFrame([(text,) for text in target], "text string")

    corpus, wanted = Counter(), Counter()
    for _, text, *_ in rows:
        corpus.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    n, m = sum(corpus.values()) + 10000, sum(wanted.values()) + 10000
    expected = []
    for doc_id, text, *_ in rows:
        words, found = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * n / ((corpus[b] + 1) * m))) for b in found)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected.append((doc_id, len(found), weight, score, len(words)))
    drawn = sorted((r for r in expected if r[4] >= 20), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    drawn = [(*r[:4], i + 1) for i, r in enumerate(drawn[: 30 * len(drawn) // 100])]
    found = [tuple(r) for r in resample(documents, goal, percent=30).collect()]
    assert sorted((r for r in found if r[4]), key=lambda r: r[4]) == drawn
    assert Counter(r[:4] for r in found) == Counter(r[:4] for r in expected)
    assert resample(documents.limit(0), goal).count() == 0


def test_cutoffs_and_ranks_with_ties(spark):
    values = [5] * 40 + [9] * 3 + [-(2**63) + 1, 2**62, 7, 7]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    for wanted in (0, 1, 3, 4, 6, 20, 47):
        cutoff, above = highest_cutoff(rows, "v", wanted)
        assert above == sum(v > cutoff for v in values) <= wanted
        assert cutoff < min(values) or sum(v >= cutoff for v in values) > wanted or wanted == len(values)
    # Ranks go on from range to range.
    found = ranked(spark.range(500), [F.desc("id")], 2_000_000).collect()
    assert sorted((r["rank"], r.id) for r in found) == [(i + 1, 499 - i) for i in range(500)]


def plain_codes(vectors, rounds=4):
    """(codes, errors, codebooks), comparing every part with every entry."""
    x = np.floor(1024 * np.array(vectors)).astype(np.int64)
    parts = x.reshape(len(x), 4, -1)
    books = [parts[:256, p].copy() for p in range(4)]

    def assign():
        far = [((parts[:, p, None] - books[p][None]) ** 2).sum(axis=2) for p in range(4)]
        return np.stack([f.argmin(axis=1) for f in far], axis=1), sum(f.min(axis=1) for f in far)

    for _ in range(rounds):
        codes, _ = assign()
        for p in range(4):
            for entry in range(len(books[p])):
                own = parts[codes[:, p] == entry, p]
                if len(own):
                    books[p][entry] = own.sum(axis=0) // len(own)
    return *assign(), np.array(books)


@pytest.mark.parametrize("n", [3000, 90])
def test_vector_codes_match_full_comparison(spark, n):
    made = np.random.default_rng(5)
    centres = made.standard_normal((12, 16))
    vectors = (centres[made.integers(0, 12, n)] + 0.2 * made.standard_normal((n, 16))).round(3)
    vectors[40:60] = vectors[0]
    vectors = vectors.tolist()
    bad = [None, [], [None] * 16, [1.0] * 15 + [float("nan")], [float("-inf")] + [0.0] * 15, [1.0] * 8]
    rows = [(i + 10, vector, i % 3 or None, "clash") for i, vector in enumerate(vectors)]
    odd = [(n + 100 + i, vector, 1, "clash") for i, vector in enumerate(bad)] + [rows[70]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, code string").repartition(3)
    coded, books = compress_vectors(table)
    # The repeated row follows its first copy.
    ids = sorted([*(r[0] for r in rows), rows[70][0]])
    codes, errors, expected = plain_codes([vectors[i - 10] for i in ids])
    assert codebook_digest(books) == codebook_digest(expected)
    names = [f"{a:02x}{b:02x}{c:02x}{d:02x}" for a, b, c, d in codes.tolist()]
    wanted = sorted(zip(ids, names, errors.tolist(), strict=True))
    assert sorted((r.vec_id, r.code, r.error) for r in coded.collect()) == wanted


def test_vector_codes_of_odd_tables(spark):
    schema = "vec_id long, embedding array<double>"
    assert compress_vectors(spark.createDataFrame([(1, None)], schema))[0].count() == 0
    few = spark.createDataFrame([(None, [1.0, 2.0, 3.0, 4.0, 5.0]), (2, [1e9, -1e9, 0.0, 0.0, 0.0])], schema)
    assert {(r.vec_id, r.code, r.error) for r in compress_vectors(few)[0].collect()} == {(None, "01010100", 0), (2, "00000000", 0)}
