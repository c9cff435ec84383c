"""Ready-to-run jobs over a folder of text tables, each with its production parameters.

Each function takes a SparkSession and the folder with ``documents.parquet``
and the other tables, and returns one operator's result for the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.llm.decontamination import contained_items
from punctuality.llm.importance import resample
from punctuality.llm.labels import all_labelled, in_fold, labelled_texts
from punctuality.llm.language_model import score_texts
from punctuality.llm.licenses import scan_licenses
from punctuality.llm.mixing import mix_sources
from punctuality.llm.near_duplicates import near_duplicates
from punctuality.llm.neighbours import nearest_vectors
from punctuality.llm.pages import extract_pages
from punctuality.llm.quality import fit_quality, score_quality
from punctuality.llm.repeated_passages import remove_repeats
from punctuality.llm.tables import kept, load
from punctuality.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from punctuality.llm.url_filters import judge_urls
from punctuality.llm.vector_codes import codebook_digest, compress_vectors

#: Labelled documents that the quality classifier is fitted on, at most.
QUALITY_ROWS = 12_000
#: Documents from this probability on count as toxic.
TOXIC_FROM = 0.3
#: Hosts and beginnings of paths whose pages are blocked or allowed.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality for every document; a third of the documents is held out from fitting."""
    documents, labels = load(spark, folder, "documents"), load(spark, folder, "labels")
    held_out = in_fold("doc_id", 3, 1)
    model = fit_quality(labelled_texts(documents, labels.where(~held_out), "quality", QUALITY_ROWS))
    scored = score_quality(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def fitted_toxicity(spark: SparkSession, folder: str) -> ToxicityModel:
    """The toxicity model, from all labelled documents that aren't held out."""
    documents, labels = load(spark, folder, "documents"), load(spark, folder, "labels")
    return fit_toxicity(all_labelled(documents, labels.where(~in_fold("doc_id", 4, 2)), "toxic"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of toxicity for every document; a quarter of the documents is held out from fitting."""
    scored = score_toxicity(load(spark, folder, "documents").select("doc_id", "text"), fitted_toxicity(spark, folder))
    toxic = (F.col("toxicity") >= TOXIC_FROM).cast("int")
    return scored.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), F.col("toxicity").alias("score"), toxic.alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(load(spark, folder, "pages"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return contained_items(load(spark, folder, "documents"), load(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes from every document, by source weights 3, 1, 2 and 150% of all words."""
    mixed = mix_sources(load(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and signatures of every document."""
    return scan_licenses(load(spark, folder, "documents"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the 400-byte strings that stand elsewhere too."""
    cut = remove_repeats(load(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles; the smallest doc_id of each is kept."""
    found = near_duplicates(load(spark, folder, "documents"), words=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = load(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document; a seventh of the documents is held out from learning."""
    held_out = in_fold("doc_id", 7, 2)
    scored = score_texts(load(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is blocked or allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(load(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A random draw of 5% of the documents, by how much their words resemble the benchmark's."""
    return resample(load(spark, folder, "documents"), load(spark, folder, "benchmark"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector in four bytes, with its error and that of all vectors with its label."""
    coded, books = compress_vectors(load(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    coded = kept(coded.select("vec_id", "label", "code", "error"), "vector-codes")
    by_label = coded.groupBy(F.struct("label").alias("of")).agg(F.sum("error").alias("label_error"))
    joined = coded.withColumn("of", F.struct("label")).join(by_label, "of")
    return joined.select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
