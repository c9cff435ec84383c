"""Each operator on small rows made up here, against brute force where the result is exact."""

import hashlib
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from punctuality import config
from punctuality.llm.decontamination import contained_items, without_items
from punctuality.llm.jobs import fitted_toxicity
from punctuality.llm.labels import all_labelled, possibly_listed
from punctuality.llm.language_model import score_texts
from punctuality.llm.licenses import scan_licenses
from punctuality.llm.logistic import fit_logistic, fit_logistic_rows
from punctuality.llm.mixing import mix_sources
from punctuality.llm.near_duplicates import near_duplicates
from punctuality.llm.neighbours import nearest_vectors
from punctuality.llm.pages import extract_pages, main_text
from punctuality.llm.quality import fit_quality, score_quality
from punctuality.llm.repeated_passages import remove_repeats
from punctuality.llm.suffixes import sort_suffixes
from punctuality.llm.toxicity import CharacterModel, _Scorer, fit_toxicity, restore_spaced, score_toxicity

SCHEMA = "doc_id long, text string, source string, size int, score string"


def prose(seed: int, words: int) -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdefgh", k=chosen.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, a shared passage, a repeated row, and texts that are null, empty, blank or very long."""
    base, shared = prose(1, 200), prose(2, 90)
    texts = [base, base, base.replace(" ", "  ", 3) + " end", prose(3, 50) + " " + shared, shared + " " + prose(4, 60)]
    texts += [None, "", " \n ", "one", "ab " * 9000, prose(5, 300), "é" * 500, "é" * 450 + "x"]
    made = [(i, text, (None, "a", "b")[i % 3], 7, "clash") for i, text in enumerate(texts)]
    return [*made, made[4]]


@pytest.fixture(scope="module")
def unnamed(rows):
    """The rows, and one without doc_id that shares a passage with others."""
    return [*rows, (None, prose(6, 30) + " " + prose(2, 90) + " " + prose(7, 30), "a", 7, "clash")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_suffixes_are_sorted():
    chosen = random.Random(7)
    texts = [bytes(chosen.choices(b"ab\0", k=chosen.randint(0, 6))) * chosen.randint(0, 40) for _ in range(300)]
    assert [texts[i] for i in sort_suffixes(texts)] == sorted(texts)


@pytest.mark.parametrize("limits", [{}, {"crowd": 1, "together": 2}])
def test_repeated_strings_are_cut_to_the_byte(spark, unnamed, limits):
    rows, documents = unnamed, spark.createDataFrame(unnamed, SCHEMA).repartition(3)
    data = [(text or "").encode() for _, text, *_ in rows]
    seen, twice = set(), set()
    for text in data:
        for i in range(len(text) - 399):
            (twice if text[i : i + 400] in seen else seen).add(text[i : i + 400])
    expected = []
    for (doc_id, *_), text in zip(rows, data, strict=True):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            if text[i : i + 400] in twice:
                gone[i : i + 400] = True
        left = np.frombuffer(text, np.uint8)[~gone].tobytes()
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected.append((doc_id, len(text), int(gone.sum()), runs, hashlib.sha256(left).hexdigest()))
    found = remove_repeats(documents, **limits).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_short_runs_can_stay(spark):
    passage, line = prose(8, 60), "x" * 450
    texts = [f"{prose(9, 20)} {passage} {prose(12, 9)} {line}", f"{passage} {prose(10, 20)}", f"{prose(11, 20)} {line}"]
    docs = spark.createDataFrame([(i, t, "a", 0, "") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.text for r in remove_repeats(docs, 200, least_words=50).collect()}
    assert passage[4:-4] not in found[0] + found[1] and line in found[0] and found[2] == texts[2]


def grouped_by_all_pairs(rows):
    """``doc_id, n_shingles, component_id`` of each row, for 3-word shingles and a similarity of 85%."""

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets = {doc_id: shingles(text) for doc_id, text, *_ in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {(i, len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_match_all_pairs(documents, rows):
    found = near_duplicates(documents, words=3, percent=85).collect()
    assert len(found) == len(rows)
    want = grouped_by_all_pairs(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == want
    assert (2, 199, 0) in want


@pytest.mark.parametrize("shared", [0, 3])
def test_large_families_are_linked_like_all_pairs(spark, monkeypatch, shared):
    monkeypatch.setattr("punctuality.llm.near_duplicates.BLOCK", 8)
    monkeypatch.setattr("punctuality.llm.near_duplicates.SHARED", shared)
    words, chosen, texts = prose(21, 120).split(), random.Random(22), []
    # A chain: each text differs from the last in two words, so its ends have little in common.
    for i in range(45):
        words = [f"new{i}" if k in (2 * i, 2 * i + 1) else w for k, w in enumerate(words)]
        texts.append(" ".join(words))
    # Copies of one text with up to five words changed; some pairs of them are less alike than 85%.
    base = prose(23, 120).split()
    for i in range(45):
        at = set(chosen.sample(range(120), chosen.randint(1, 5)))
        texts.append(" ".join(f"other{i}" if k in at else w for k, w in enumerate(base)))
    chosen.shuffle(texts)
    made = [(i, text, "a", 7, "clash") for i, text in enumerate(texts)]
    found = near_duplicates(spark.createDataFrame(made, SCHEMA), words=3, percent=85).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == grouped_by_all_pairs(made)


@pytest.mark.parametrize(("operator", "result"), [(near_duplicates, "near-duplicates"), (remove_repeats, "repeated-spans")])
def test_only_the_result_stays_stored(documents, scratch, monkeypatch, operator, result):
    monkeypatch.setattr(config, "shared_dir", lambda spark: scratch)
    found = operator(documents)
    assert {path.parts[-4] for path in Path(scratch).rglob("*.parquet")} == {result}
    assert found.count() == documents.count()


def test_mix_meets_its_targets(spark):
    made = [(i, prose(i, 20 + i % 60), "abc"[i % 3], 0, "") for i in range(300)] + [(900, None, None, 0, ""), (901, "one two", None, 0, "")]
    found = mix_sources(spark.createDataFrame(made, SCHEMA)).collect()
    source = {row[0]: row[2] for row in made}
    total = sum(r.size for r in found)
    targets = {source[r.doc_id]: r.target for r in found}
    assert len(found) == len(made) and sum(targets.values()) == pytest.approx(1.5 * total)
    for name, target in targets.items():
        assert abs(sum(r.taken for r in found if source[r.doc_id] == name) - target) <= 32
    assert all(0 <= r.taken <= 2 * r.size for r in found)


def test_small_sources_meet_their_targets_in_many_shards(spark):
    made = [(i, "w " * 100, "a", 0, "") for i in range(4000)]
    made += [(10000 + i, "one two three", "b", 0, "") for i in range(200)] + [(20000 + i, "w " * 50, "c", 0, "") for i in range(60)]
    source = {row[0]: row[2] for row in made}
    docs = spark.createDataFrame(made, SCHEMA)
    for weights in ((3, 1, 2), (1, 1, 1)):
        found = mix_sources(docs, weights, shard_words=2000).collect()
        for name in "bc":
            target = next(r.target for r in found if source[r.doc_id] == name)
            assert sum(r.taken for r in found if source[r.doc_id] == name) == pytest.approx(target, rel=0.04)
    # Little is wanted of the large source: less than a block for each of its shards.
    found = mix_sources(docs, (1, 5, 5), share=0.005, shard_words=2000).collect()
    target = next(r.target for r in found if source[r.doc_id] == "a")
    assert abs(sum(r.taken for r in found if source[r.doc_id] == "a") - target) <= 32


def test_benchmark_items_are_found_with_other_values(spark):
    # Questions made up for this test.
    item = "Tom has 3 apples and gives 3 pears to his friend Anna who lives 5 km away"
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    texts = [item, "x. " + item.replace("3", "7").replace("Anna", "Maria"), item.replace("3 pears", "8 pears"), None, "", prose(1, 40)]
    docs = spark.createDataFrame([(i, t, "a", 0, "") for i, t in enumerate(texts)], SCHEMA)
    assert {(r.doc_id, r.same_values) for r in contained_items(docs, bench).collect()} == {(0, True), (1, False)}
    assert {r.doc_id for r in without_items(docs, bench).collect()} == {2, 3, 4, 5}


def test_benchmark_names_at_sentence_starts_and_short_items(spark):
    # Questions made up for this test.
    item = "Sam has 12 marbles. Tom has 5 marbles more than Sam. How many marbles do they have together?"
    other = item.replace("Sam", "Ann").replace("Tom", "Bob")
    bench = spark.createDataFrame([(1, item), (2, "Define osmosis briefly."), (3, "Is 7 prime?"), (4, "Paris 1900"), (5, "")], "item_id long, text string")
    texts = [f"Read this. {other} Yes.", item.replace("than Sam", "than Eve"), "First, define osmosis briefly. Then go on with it.", "So is 9 prime or not?"]
    texts += ["They saw Paris 1900 in a book.", "They saw Rome 1950 in a book.", "Define osmosis", "Is 8 prime"]
    docs = spark.createDataFrame([(i, t, "a", 0, "") for i, t in enumerate(texts)], SCHEMA)
    found = {(r.doc_id, r.item_id, r.same_values) for r in contained_items(docs, bench).collect()}
    assert found == {(0, 1, False), (2, 2, True), (3, 3, False), (4, 4, True), (7, 3, False)}


def test_values_alone_match_only_themselves(spark):
    bench = spark.createDataFrame([(1, "Paris London Rome Berlin Madrid"), (2, "2 3 5 7 11")], "item_id long, text string")
    texts = ["Anna Maria John Peter Paul", "1 2 3 4 5 6 7", "We saw Paris London Rome Berlin Madrid", "2, 3, 5, 7, 11"]
    docs = spark.createDataFrame([(i, t, "a", 0, "") for i, t in enumerate(texts)], SCHEMA)
    assert {(r.doc_id, r.item_id, r.same_values) for r in contained_items(docs, bench).collect()} == {(2, 1, True), (3, 2, True)}


def test_license_phrases_and_signatures(spark):
    texts = ["Licensed under the Apache License, Version 2.0. CC-BY cc by", "All rights\nreserved", "accby", None, ""]
    docs = spark.createDataFrame([(i, t, "a", 0, "") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert (found[0].n_words, found[0].n_base, found[0].first_word, found[0].last_word) == (12, 2, 8, 10)
    assert found[0].labels == "apache-2.0,cc-by" and found[1].labels == "reserved"
    assert [found[i].labels for i in (2, 3, 4)] == ["", "", ""] and found[3].first_word is None


def test_short_license_names(spark):
    expected = {
        "# SPDX-License-Identifier: MIT\nimport os": "mit",
        "// SPDX-License-Identifier: (MIT OR Apache-2.0)": "apache-2.0,mit",
        "SPDX-License-Identifier: BSD-3-Clause": "bsd",
        "SPDX-License-Identifier: EPL-2.0": "epl-2.0",
        "Apache-2.0": "apache-2.0",
        "BSD-3-Clause": "bsd",
        "MPL-2.0": "mpl-2.0",
        "This is GPLv2 code": "gpl-2",
        "Apache License v2.0": "apache-2.0",
        "Released under the MIT.": "mit",
        "They studied at MIT and won in the EPL 2-0, a simple example": "",
        "Wir kommen mit dem Apache 2 Server": "",
    }
    docs = spark.createDataFrame([(i, t, "a", 0, "") for i, t in enumerate(expected)], SCHEMA)
    found = {r.doc_id: (r.labels, r.score > 0) for r in scan_licenses(docs).collect()}
    assert [found[i] for i in range(len(expected))] == [(labels, labels != "") for labels in expected.values()]


def test_nearest_vectors_with_ties_and_unusable_rows(spark):
    random_vectors = np.random.default_rng(1).standard_normal((300, 8)).tolist()
    made = [(i, vector) for i, vector in enumerate(random_vectors)] + [(400, random_vectors[0]), (401, random_vectors[0])]
    bad = [(500, None), (501, [0.0] * 8), (502, [None] * 8), (503, [float("nan")] * 8)]
    table = spark.createDataFrame(made + bad, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, table.where("vec_id % 20 = 0"), top=5, share=1.0, block=100).collect()
    vectors = dict(made)
    for query in {r.query_id for r in found}:
        best = sorted((-float(np.dot(vectors[query], v)), i) for i, v in made if i != query)[:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == query] == [i for _, i in best]
    assert not {r.query_id for r in found} & {500, 501, 502, 503}


def test_likelihoods(documents, rows):
    found = {r.doc_id: r for r in score_texts(documents, F.col("doc_id") != 10, states=2, rounds=2).collect()}
    words = {i: [*(text or "").split(), None] for i, text, *_ in rows}
    learned = [w for i, *_ in rows if i != 10 for w in words[i]]
    n, v = len(learned), len(set(learned))
    for i, own in words.items():
        base = sum(np.log10((learned.count(w) + 1) / (n + v + 1)) for w in set(own) for _ in range(own.count(w))) if len(own) < 400 else None
        assert (found[i].n_tokens, found[i].train_tokens) == (len(own), n)
        assert base is None or found[i].base_score == pytest.approx(base)
        assert found[i].score < 0


def test_scores_follow_the_labels(documents):
    # Texts made up for this test; "zonk" stands for an insult.
    good = [(prose(i, 80), 0) for i in range(60)]
    toxic = [(f"{prose(100 + i, 40)} zonker {prose(200 + i, 40)} zonker", 1) for i in range(60)]
    model = fit_toxicity(good + toxic)
    probes = [(0, prose(900, 80)), (1, prose(901, 40) + " z0nk3r and z o n k e r " + prose(902, 30))]
    spark = documents.sparkSession
    scored = {r.doc_id: r.toxicity for r in score_toxicity(spark.createDataFrame(probes, "doc_id long, text string"), model).collect()}
    assert scored[0] < 0.3 <= scored[1]
    noisy = [(" ".join(f"{w}###" for w in prose(300 + i, 80).split()), 0) for i in range(60)]
    quality = fit_quality([(text, 1) for text, _ in good] + noisy)
    probes = [(0, " ".join(f"{w}###" for w in prose(903, 80).split())), (1, prose(904, 80))]
    scored = {r.doc_id: r.score for r in score_quality(spark.createDataFrame(probes, "doc_id long, text string"), quality).collect()}
    assert scored[0] < 0.5 < scored[1]
    for frame in (score_toxicity(documents, model), score_quality(documents, quality)):
        assert frame.count() == documents.count()


def test_toxicity_is_learned_from_every_labelled_text(spark, scratch):
    # Texts made up for this test; "zonker" stands for an insult.
    made = [(i, "zonker here" if i % 10 == 0 else "fine here", int(i % 10 == 0)) for i in range(12_000)]
    made.append((12_001, "zonker " + "here " * 5000, 1))
    table = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    table.select("doc_id", "text").write.parquet(f"{scratch}/documents.parquet")
    table.select("doc_id", "toxic").write.parquet(f"{scratch}/labels.parquet")
    words = Counter(w for i, text, _ in made if zlib.crc32(str(i).encode()) % 4 != 2 for w in text.split())
    assert fitted_toxicity(spark, scratch).words == words


def test_fitting_moves_labelled_texts_only_and_leaves_no_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(config, "shared_dir", lambda spark: scratch)
    # Texts made up for this test; "zonker" stands for an insult.
    made = [(i, f"{prose(i, 9)} {'zonker' if i % 4 == 0 else 'fine'}") for i in range(2000)]
    table = spark.createDataFrame([*made, (None, "no id"), (0, "again")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in [*range(0, 2000, 10), 5000]], "doc_id int, toxic int")
    moved = possibly_listed(table, labels.withColumnRenamed("doc_id", "of"))
    assert moved.columns == table.columns and 201 <= moved.count() < 220
    labelled = all_labelled(table, labels, "toxic")
    assert sorted(map(tuple, labelled.collect())) == sorted([(text, int(i % 4 == 0)) for i, text in made[::10]] + [("again", 1)])
    fit_toxicity(labelled)
    assert not list(Path(scratch).rglob("*.parquet"))


def test_stored_rows_give_the_weights_of_arrays(spark):
    rng = np.random.default_rng(4)
    x = np.column_stack([np.ones(300), rng.normal(size=(300, 2))])
    y = (x @ [-1, 2, 0.5] + rng.normal(size=300) > 0).astype(float)
    for labels in (y, np.ones(300)):
        rows = spark.createDataFrame([(*map(float, own), int(label)) for own, label in zip(x, labels)], "a double, b double, c double, y int")
        assert fit_logistic_rows(rows, ["a", "b", "c"], "y") == pytest.approx(fit_logistic(x, labels))


def test_spaced_words_are_found_anywhere_in_a_run():
    # Words made up for this test; "zonker" stands for an insult.
    words = "what a fine day for the people who are on a long way to you and me".split()
    model = CharacterModel(Counter(words * 20 + ["zonker"] * 5))
    assert restore_spaced("a z o n k e r", model) == "a zonker"
    assert restore_spaced("y o u  a r e  a  z.0.n.k.3.r", model) == "you are a zonker"
    scorer = _Scorer({"zonker": 2.0}, model.words)
    long_run = " ".join("".join(words * 30) + "zonker" + "".join(words))
    for text in ("what a z o n k e r", long_run):
        assert scorer.measures(text)[1] == 1.0
    assert scorer.measures(" ".join("".join(words * 30)))[1] == 0.0


def test_main_text(spark):
    # A page made up for this test.
    article = "<h2>Title</h2><p>The cat is on the mat &amp; it was there for a long time, as the dog is in the yard.</p><p>Yes."
    page = f'<nav><a href=x>Home</a></nav><div class="ad">Buy the best of it</div><article>{article}</article><footer>The end of it all</footer>'
    expected = "Title\n\nThe cat is on the mat & it was there for a long time, as the dog is in the yard.\n\nYes."
    assert main_text(page) == expected and main_text("") == ""
    table = spark.createDataFrame([(1, "u", page), (2, None, None)], "page_id long, url string, html string")
    assert {(r.page_id, r.text, r.n_chars) for r in extract_pages(table).collect()} == {(1, expected, len(expected)), (2, "", 0)}


@pytest.mark.parametrize(
    "said",
    [
        "Questa mattina il sindaco ha aperto la nuova biblioteca della città, dove si trovano migliaia di volumi raccolti negli anni.",
        "Сегодня утром в городе открылась новая библиотека, и жители пришли посмотреть на книги, которые собирали много лет.",
        "Dziś rano w mieście otwarto nową bibliotekę, a mieszkańcy przyszli obejrzeć książki gromadzone przez wiele lat.",
    ],
)
@pytest.mark.parametrize("opened, closed", [("<article>", "</article>"), ("<div>", "</div>")])
def test_main_text_in_other_languages(said, opened, closed):
    # Pages made up for this test.
    menu = "<ul><li><a href=a>Menu</a><li><a href=b>" + said + "</a></ul>"
    page = f"{menu}{opened}<h1>{said[:20]}</h1><p>{said}</p><p>{said[:50]}</p>{closed}<div class=comments><p>{said} {said}</p></div><footer>{said}</footer>"
    assert main_text(page) == "\n\n".join(part.strip() for part in (said[:20], said, said[:50]))


def test_main_text_inside_elements_named_like_side_parts():
    # Pages made up for this test.
    said = "The cat is on the mat and it was there for a long time, as the dog is in the yard."
    side = "You can read all of the news that we have for you, and it is on the site for a week."
    for opened, closed in (
        ('<body class="has-sidebar">', "</body>"),
        ('<body class="sidebar">', "</body>"),
        ('<article class="post category-legal">', "</article>"),
        ('<article class="promo">', "</article>"),
        ('<form id="form1" action="x"><div class="with-sidebar">', "</div></form>"),
    ):
        for name in ("site-footer", "cookie-notice", "menu", "col related-posts"):
            assert main_text(f'{opened}<p>{said}</p><div class="{name}"><p>{side}</p></div>{closed}') == said
    assert main_text(f"<div><p>{said} {said}</p></div><form><p>{side}</p></form>") == f"{said} {said}"
    assert main_text(f"<form><article><p>{said}</p></article></form><div class=comments><p>{side} {side}</p></div>") == said


def test_empty_tables(nothing):
    bench = nothing.select(F.col("doc_id").alias("item_id"), "text")
    vectors = nothing.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"))
    results = [mix_sources(nothing), scan_licenses(nothing), near_duplicates(nothing), remove_repeats(nothing), contained_items(nothing, bench)]
    results += [score_texts(nothing, F.lit(True)), nearest_vectors(vectors, vectors), score_quality(nothing, fit_quality([]))]
    results.append(score_toxicity(nothing, fit_toxicity([])))
    assert [df.count() for df in results] == [0] * len(results)
