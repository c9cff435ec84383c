"""Turn raw documents into a training mix.

Each stage takes all documents that the one before it kept, and its decisions
take effect: toxic documents go, of near duplicates one stays, repeated passages
are cut out, documents with benchmark items go, and the rest is mixed by source.

    PYTHONPATH=. python -c "import corpus_pipeline as p; ...; p.run(spark, folder)"

``folder`` holds ``documents``, ``labels`` and ``benchmark`` as Parquet. Every
stage is written below ``spark.checkpoint.dir`` and read again by the next one,
so a lost executor costs no more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.llm.decontamination import without_items
from punctuality.llm.jobs import TOXIC_FROM, fitted_toxicity
from punctuality.llm.mixing import mix_sources
from punctuality.llm.near_duplicates import near_duplicates
from punctuality.llm.repeated_passages import remove_repeats
from punctuality.llm.tables import kept, load
from punctuality.llm.toxicity import score_toxicity


def _joined(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """The documents that ``decided`` names by doc_id and text_key, with its other columns.

    Rows that repeat both id and text become one.
    """
    row = F.struct(docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text_key"))
    named = decided.withColumn("__row", F.struct("doc_id", "text_key")).drop("doc_id", "text_key")
    return docs.withColumn("__row", row).join(named, "__row").dropDuplicates(["__row"]).drop("__row")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are probably toxic, disguised words included."""
    scored = score_toxicity(docs, fitted_toxicity(spark, folder))
    return scored.where(F.col("toxicity") < TOXIC_FROM).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group that shares 80% of its five-word shingles."""
    first = near_duplicates(docs).where(F.col("component_id").eqNullSafe(F.col("doc_id")))
    return _joined(docs, first.select("doc_id", "text_key").distinct())


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages of 50 words or more that stand elsewhere too; ``n_chars`` follows the text.

    Such passages have 220 bytes or more, unless nearly all their words are very short.
    """
    cut = remove_repeats(docs, length=220, least_words=50)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that contain a benchmark item, also with other numbers, names or units."""
    return without_items(docs, load(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes words of, with ``size``, their words, and ``taken``, the words to train on."""
    taken = mix_sources(docs).groupBy("doc_id", "text_key").agg(F.max("size").alias("size"), F.sum("taken").alias("taken"))
    return _joined(docs.drop("size", "taken"), taken.where("taken > 0"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = load(spark, folder, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
