"""Group near-duplicate documents with min-max hashing.

1. **Signatures.** A document is its set of word shingles. Each permutation of
   the shingles gives two values, the smallest and the largest, so a signature
   needs half as many hash evaluations as one of minima alone, and its share of
   equal values estimates the similarity with less variance.
2. **Families.** Equal sets are one from here on. Sets that agree in a whole
   band of the signature belong to one family, directly or through others.
3. **Links.** Within a family, similarity is computed on the full sets. A large
   family is cut into blocks. First each block is compared with itself and with
   a few members that all blocks get; that connects most copies of one text.
   Then only what isn't connected to the family's largest part is compared with
   all its blocks, as links within that part would change nothing. Each pair of
   blocks is a group of its own, so no group outgrows a task.
4. **Components** of these links are the groups of near duplicates.

Two sets of similarity s share one of n bands with probability 1 - (1 - s^6)^n.
There are as many bands as it takes to miss one pair in 100,000 at the wanted similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctuality.llm.components import components
from punctuality.llm.tables import kept, passing, widened
from punctuality.llm.words import FACTORS, mixed, shingle_sets

#: Values of a band, and how likely a pair just similar enough may be missed.
VALUES, MISSED = 6, 1e-5
#: Texts of a block; a group holds one or two blocks.
BLOCK = 256
#: Members of a large family that all its blocks get, on average.
SHARED = 16
#: Shingles that are hashed at once.
SLICE = 1 << 14


def band_count(percent: int) -> int:
    """Bands that a signature needs to find sets of that similarity."""
    return max(1, round(math.log(MISSED) / math.log(1 - min(percent, 99) ** VALUES / 100**VALUES)))


def signature(shingles: np.ndarray, n: int) -> np.ndarray:
    """The minimum and the maximum of the shingles under each of ``n`` permutations."""
    low, high = np.full(n, np.iinfo(np.uint64).max), np.zeros(n, np.uint64)
    for i in range(0, len(shingles), SLICE):
        values = shingles[i : i + SLICE] * FACTORS[:n, None]
        low, high = np.minimum(low, values.min(axis=1)), np.maximum(high, values.max(axis=1))
    return np.stack([low, high], axis=1).ravel()


def _bands(shingles: np.ndarray, bands: int) -> np.ndarray:
    rows = signature(shingles, bands * VALUES // 2).reshape(bands, VALUES)
    return mixed((mixed(rows) * FACTORS[:VALUES]).sum(axis=1) + np.arange(bands, dtype=np.uint64)).view(np.int64)


def _signed(documents: DataFrame, words: int, n_bands: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, set_key, bands``; the last two are null for documents without words."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands = [], [], []
            for shingles in shingle_sets(batch["text"], words):
                sizes.append(len(shingles))
                keys.append(int(mixed(shingles * FACTORS[1] + np.uint64(1)).sum().view(np.int64)) if len(shingles) else None)
                bands.append(_bands(shingles, n_bands) if len(shingles) else None)
            columns = [batch["doc_id"], batch["text_key"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_shingles", "set_key", "bands"])

    rows = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    schema = widened(rows.drop("text"), "n_shingles long, set_key long, bands array<long>")
    return rows.mapInArrow(signed, schema)


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set of its group; sets are linked if 100 * common >= percent * all shingles."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    owners = np.repeat(np.arange(n), sizes)[np.argsort(codes, kind="stable")]
    holders = np.bincount(codes)
    first = np.r_[0, np.cumsum(holders)]
    group = np.arange(n)
    begin = 0
    for i in range(n):
        own = codes[begin : begin + sizes[i]]
        begin += sizes[i]
        own = own[holders[own] > 1]
        if not len(own):
            continue
        lengths = holders[own]
        places = np.repeat(first[own] - np.r_[0, np.cumsum(lengths)[:-1]], lengths) + np.arange(lengths.sum())
        common = np.bincount(owners[places], minlength=n)
        linked = np.flatnonzero(100 * common >= percent * (sizes + sizes[i] - common))
        old = np.unique(group[linked])
        if len(old) > 1:
            group[np.isin(group, old)] = old[0]
    return group


def _links(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` that connect what is similar within each group of (group, set_key, text)."""

    def compared(key: tuple, table: pa.Table) -> pa.Table:
        keys = table["set_key"].to_numpy()
        group = similar_sets(list(shingle_sets(table["text"].combine_chunks(), words)), percent)
        joined = group != np.arange(len(keys))
        return pa.table({"a": keys[joined], "b": keys[group[joined]]})

    return members.groupBy("group").applyInArrow(compared, "a long, b long")


def _blocks(members: Column) -> Column:
    return F.ceil(members / BLOCK).cast("int")


def _own_blocks(families: DataFrame) -> DataFrame:
    """``set_key, groups``: each member's block, and all blocks of the family for the members they share."""
    sizes = kept(families.groupBy("component").agg(F.count("*").alias("size")), "family-sizes")
    blocks = _blocks(F.col("size"))
    shared = (F.col("node") == F.col("component")) | (F.pmod(F.xxhash64("node"), "size") < SHARED)
    of = F.when(shared, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(F.pmod(F.hash("node"), blocks)))
    groups = F.transform(of, lambda block: F.struct("component", block.alias("i"), block.alias("j")))
    return families.join(sizes, "component").select(F.col("node").alias("set_key"), groups.alias("groups"))


def _parts_to_compare(families: DataFrame, found: DataFrame) -> DataFrame:
    """``set_key, groups`` for families of several blocks that aren't yet connected.

    What lies outside a family's largest part fills its first blocks. These are
    compared with each other and with all blocks of the largest part.
    """
    placed = families.withColumnRenamed("node", "set_key").join(found.withColumnRenamed("component", "part"), "set_key", "left")
    placed = kept(placed.withColumn("part", F.coalesce("part", "set_key")), "connected-parts")
    parts = placed.groupBy("component", "part").agg(F.count("*").alias("n"))
    largest = parts.groupBy("component").agg(F.max(F.struct("n", "part")).alias("largest"), F.sum("n").alias("size"))
    open_ = largest.where((F.col("size") > BLOCK) & (F.col("size") > F.col("largest.n")))
    first, rest = _blocks(F.col("size") - F.col("largest.n")), _blocks(F.col("largest.n"))
    outside = F.col("part") != F.col("largest.part")
    own = F.when(outside, F.pmod(F.hash("set_key"), first)).otherwise(first + F.pmod(F.hash("set_key"), rest))
    others = F.sequence(F.lit(0), F.when(outside, first + rest).otherwise(first) - 1)
    groups = F.transform(others, lambda other: F.struct("component", F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    return placed.join(open_, "component").select("set_key", groups.alias("groups"))


def _grouped(documents: DataFrame, words: int, percent: int) -> DataFrame:
    signed = kept(_signed(documents, words, band_count(percent)), "signatures")
    sets = kept(
        signed.where(F.col("set_key").isNotNull())
        .groupBy("set_key")
        .agg(F.min(F.struct("doc_id", "text_key")).alias("first"), F.first("bands").alias("bands")),
        "shingle-sets",
    )
    banded = kept(sets.select("set_key", F.explode("bands").alias("band")), "bands")
    shared = kept(banded.groupBy("band").agg(F.min("set_key").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n"), "shared-bands")
    families = kept(components(banded.join(shared, "band").select(F.col("set_key").alias("a"), "b")), "families")

    texts = documents.select(F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("first"), "text")
    chosen = kept(_own_blocks(families).join(sets.drop("bands"), "set_key").select("set_key", "groups", "first"), "family-members")
    # Families grow with the documents, so their side is never broadcast, not even while it is small.
    members = texts.join(chosen.hint("merge"), "first").dropDuplicates(["set_key"])
    members = kept(members.select("set_key", "groups", "text"), "member-texts")

    def links(grouped: DataFrame) -> DataFrame:
        return kept(_links(grouped.select(F.explode("groups").alias("group"), "set_key", "text"), words, percent), "links")

    near = links(members)
    found = components(near)
    apart = kept(_parts_to_compare(families, found.withColumnRenamed("node", "set_key")), "family-parts")
    if not apart.isEmpty():
        found = components(near.unionByName(links(members.drop("groups").join(apart, "set_key"))))
    found = found.withColumnRenamed("node", "set_key")

    placed = sets.drop("bands").join(found, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    smallest = kept(placed.groupBy("component").agg(F.min("first.doc_id").alias("component_id")), "smallest")
    of_set = kept(placed.join(smallest, "component").select("set_key", "component_id"), "components")
    return (
        signed.drop("bands")
        .withColumn("set_key", F.coalesce("set_key", F.xxhash64("doc_id", F.lit("no words"))))
        .join(of_set, "set_key", "left")
        .select("doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Documents are linked if their sets of ``words``-word shingles have at least
    ``percent`` percent of all their shingles in common. Returns ``doc_id,
    text_key, n_shingles, component_id``, one row for each input row;
    ``component_id`` is the smallest doc_id that links lead to, and
    ``text_key`` tells apart rows that share a doc_id. A null text and one
    without words have no shingles and no links. Other columns are not read.
    """
    with passing(documents.sparkSession) as lasting:
        return lasting(_grouped(documents, words, percent), "near-duplicates")
