"""Labelled texts, to fit classifiers on: all of them, or a bounded sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits that tell which ids can be labelled: 8 MB, enough for tens of millions of labels.
BITS = 1 << 26


def in_fold(key: str, parts: int, part: int) -> Column:
    """Whether a row belongs to one of ``parts`` folds, by the crc32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts == part


def _marked(labels: DataFrame, label: str) -> DataFrame:
    marked = labels.where(F.col(label).isin(0, 1)).select(F.col("doc_id").alias("of"), F.col(label).cast("int").alias("label"))
    return marked.distinct()


def possibly_listed(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is in the column ``of`` of ``ids``, and a few others, found without moving any text.

    Each id has a bit, by its hash. The bits have a fixed size, however many ids there are.
    """

    def place(key: str) -> Column:
        return F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(BITS))

    bits = F.bitmap_construct_agg(F.bitmap_bit_position(place("of"))).alias("__bits")
    listed = ids.groupBy(F.bitmap_bucket_number(place("of")).alias("__bucket")).agg(bits)
    at = F.bitmap_bit_position(place("doc_id")).cast("int")
    byte = F.conv(F.hex(F.substring("__bits", F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
    bucketed = documents.withColumn("__bucket", F.bitmap_bucket_number(place("doc_id"))).join(F.broadcast(listed), "__bucket")
    return bucketed.where(F.getbit(byte, at % 8) == 1).select(documents.columns)


def all_labelled(documents: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``text, label`` of every document with text that ``label`` marks with 0 or 1; one labelled twice counts with both labels."""
    marked = _marked(labels, label)
    texts = possibly_listed(documents.select("doc_id", "text").where("text IS NOT NULL"), marked)
    # Labels grow with the documents, so they are never broadcast, not even while they are few.
    return texts.join(marked.hint("merge"), F.col("doc_id") == F.col("of")).select("text", "label")


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, rows: int, longest: int = 20_000) -> list[tuple[str, int]]:
    """(text, label) of at most ``rows`` documents that ``label`` marks with 0 or 1.

    One order, by a hash of doc_id, goes over both labels. So each has the share
    that it has among all labelled documents, however many there are.
    The documents are chosen before their texts are read, so the chosen ids are
    few enough to be sent to all executors. Documents without text, without
    label or with more than ``longest`` characters are left out. The texts come
    in a fixed order; a doc_id that is labelled twice counts with both labels.
    """
    ids = _marked(labels, label).orderBy(F.xxhash64("of"), "of", "label").limit(rows)
    usable = documents.select("doc_id", "text").where(F.length("text") <= longest)
    found = usable.join(F.broadcast(ids), F.col("doc_id") == F.col("of")).select("text", "label").collect()
    return sorted((row.text, row.label) for row in found)
