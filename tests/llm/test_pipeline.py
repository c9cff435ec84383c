"""The corpus pipeline stage by stage, and the models it fits, on tables made up here."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from punctuality.llm.labels import labelled_texts
from punctuality.llm.toxicity import fit_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def prose(seed: int, words: int) -> str:
    chosen = random.Random(seed)
    vocabulary = ["".join(chosen.choices("abcdefghijklmno", k=chosen.randint(2, 8))) for _ in range(400)]
    return " ".join(chosen.choices(vocabulary, k=words))


@pytest.fixture(scope="module")
def texts():
    """Clean texts, and after them what each stage is there for; "zonker" stands for an insult."""
    made = {i: prose(i, 80 + i) for i in range(60)}
    passage = prose(777, 55)
    made |= {100: f"{prose(100, 60)} you zonker {prose(101, 20)} zonkers"}
    made |= {200: prose(200, 200), 201: prose(200, 200) + " and more"}
    made |= {300: f"{prose(300, 70)} {passage} {prose(301, 40)}", 301: f"{passage} {prose(302, 90)}"}
    made |= {400: f"{prose(400, 50)} Ann has 7 pens and gives 2 of them to her brother before the lesson starts. {prose(401, 50)}"}
    return made | {500: None, 501: ""}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, "en", "ab"[i % 2], len(text or "")) for i, text in texts.items()]
    labelled = [(1000 + i, f"{prose(2000 + i, 60)} {'zonker' if i % 8 == 0 else 'zebra'} {prose(4000 + i, 30)}") for i in range(400)]
    spark.createDataFrame(rows + [(i, text, "en", "a", len(text)) for i, text in labelled], SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int("zonker" in text)) for i, text in labelled]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    item = "Tom has 3 pens and gives 4 of them to her brother before the lesson starts."
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_removes_what_it_is_for(spark, folder, texts):
    docs = spark.createDataFrame([(i, text, "en", "ab"[i % 2], len(text or "")) for i, text in texts.items()], SCHEMA)
    stages, kept = dict(corpus_pipeline.STAGES), {}
    for name, stage in stages.items():
        result = stage(spark, docs, folder)
        assert name == "source mix" or result.columns == docs.columns
        kept[name] = {r.doc_id: r.text for r in result.collect()}
    everything = set(texts)
    assert everything - set(kept["toxicity"]) == {100}
    assert everything - set(kept["near duplicates"]) == {201}
    assert everything - set(kept["benchmark decontamination"]) == {400}
    cut = kept["repeated passages"]
    assert set(cut) == everything
    assert {i for i in everything - {200, 201} if cut[i] != texts[i]} == {300, 301}
    assert prose(777, 55)[5:-5] not in cut[300] + cut[301]
    assert cut[301].strip().endswith(prose(302, 90)[20:])


def test_the_whole_run_keeps_clean_documents(spark, folder, texts):
    found = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert not found & {100, 201, 400}
    # The mix takes more words than there are, but may pass over a few short texts.
    assert len(found & set(range(60))) > 50


def test_few_labels_raise_no_more_alarms_than_many(spark):
    # One text in ten is toxic; "zonk" and "blarg" stand for insults.
    made = [(i, f"{prose(i, 60)} {('zonk', 'blarg')[i % 20 // 10] if i % 10 == 0 else 'fine'}", int(i % 10 == 0)) for i in range(3000)]
    table = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    labels = table.select("doc_id", "toxic")
    for rows in (300, 3000):
        sample = labelled_texts(table, labels, "toxic", rows)
        assert len(sample) == rows and sum(label for _, label in sample) == pytest.approx(rows / 10, rel=0.4)
        scored = score_toxicity(table, fit_toxicity(sample)).withColumn("alarm", F.col("toxicity") >= 0.3)
        shares = {r.toxic: r.share for r in scored.groupBy("toxic").agg(F.avg(F.col("alarm").cast("int")).alias("share")).collect()}
        assert shares[0] < 0.02 and shares[1] > 0.95
