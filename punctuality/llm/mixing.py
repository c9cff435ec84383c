"""Mix sources to target weights with Sainte-Lague apportionment.

1. **Targets.** Weights share the wished number of words between the sources.
   No source gives more than ``most`` times what it has; what it can't give
   goes to the others by weight.
2. **Quotas.** Documents are dealt into shards, those of a small source into
   few, so that each holds many blocks of it. In each shard the wished words
   are cut into equal blocks, and the blocks go to the sources one by one, each
   to the source with the highest quotient votes / (2 * blocks so far + 1).
3. **Selection.** A source's documents in a shard stand in a seeded order, as
   one row of blocks. Its quota covers the row as often as it fits; the rest is
   a run of blocks from a seeded start, round the end of the row if need be.
   So documents stay whole but for the two at the ends of that run.

Everything is an aggregate, a window or a join: a window holds one shard's part
of one source, whatever share of all rows a source has. Only the table of
sources, with one row for each, is ordered as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctuality.llm.tables import count_words, kept


#: Blocks that a source should get in each of its shards, so that rounding to whole blocks hardly matters.
MANY_BLOCKS = 100


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to rows of (source, source_size).

    The sources take ``weights`` in turn, in code point order with null last.
    The targets add up to ``share`` times all sizes, or to ``most`` times if
    that is less.
    """
    everywhere = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighed = (
        sources.withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
        .withColumn("limit", F.lit(float(most)) * F.col("source_size"))
        .withColumn("wished", F.lit(float(share)) * F.sum("source_size").over(everywhere))
        .withColumn("all_weights", F.sum("weight").over(everywhere))
    )
    # The sources that reach their limit first are those with the least limit for their weight.
    before = Window.orderBy(F.col("limit") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("wished") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.col("all_weights") - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    judged = weighed.withColumn("full", F.col("limit") * weight_left <= left * F.col("weight"))
    full = F.col("full")
    rest = F.col("wished") - F.sum(F.when(full, F.col("limit")).otherwise(0.0)).over(everywhere)
    rest_weight = F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).over(everywhere)
    return judged.select(
        "source",
        "source_size",
        F.when(full, F.col("limit")).otherwise(F.try_divide(rest * F.col("weight"), rest_weight)).alias("target"),
        F.sum("source_size").over(everywhere).alias("all_words"),
    )


def apportion(votes: DataFrame, block_words: int) -> DataFrame:
    """Sainte-Lague blocks for rows of (shard, source, votes), as ``blocks``.

    A source's final number lies near its exact share q of the shard's n
    blocks: with s sources, within q / n * s / 2 + 1. What lies below that
    range is given at once; only the quotients inside it are ranked, so the
    ranked rows grow with the sources of a shard, not with its blocks.
    """
    shard = Window.partitionBy("shard")
    n = F.round(F.sum("votes").over(shard) / block_words)
    exact = F.coalesce(F.try_divide(F.col("votes") * F.col("n"), F.sum("votes").over(shard)), F.lit(0.0))
    spread = F.coalesce(F.try_divide(F.col("exact") * F.count("*").over(shard), 2 * F.col("n")), F.lit(0.0)) + 1
    ranged = (
        votes.withColumn("n", n)
        .withColumn("exact", exact)
        .withColumn("spread", spread)
        .withColumn("sure", F.greatest(F.lit(0), F.floor(F.col("exact") - F.col("spread"))).cast("long"))
        .withColumn("left", (F.col("n") - F.sum("sure").over(shard)).cast("long"))
    )
    seats = F.sequence(F.col("sure"), F.ceil(F.col("exact") + F.col("spread")).cast("long"))
    quotients = ranged.select("shard", "source", "votes", "sure", "left", F.explode(seats).alias("seat"))
    by_quotient = shard.orderBy((F.col("votes") / (2 * F.col("seat") + 1)).desc(), F.col("source").asc_nulls_last(), "seat")
    return (
        quotients.withColumn("won", (F.row_number().over(by_quotient) <= F.col("left")).cast("long"))
        .groupBy("shard", "source")
        .agg((F.first("sure") + F.sum("won")).alias("blocks"))
    )


def _overlap(first: Column, last: Column) -> Column:
    """Words of a document (``begins`` to ``ends``) between two places of its row of words."""
    return F.greatest(F.lit(0), F.least(F.col("ends"), last) - F.greatest(F.col("begins"), first))


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    shard_words: int = 100_000,
    block_words: int = 16,
    seed: int = 17,
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``doc_id, text_key, size, source_size, target, taken``, one row
    for each input row; ``text_key`` tells apart rows that share a doc_id. A
    null or empty text has size 0 and gives nothing; a null source is a source
    of its own; repeated rows count each for itself. Other columns are not
    read. The same rows give the same result, however they are partitioned.
    """
    text_key = F.xxhash64(F.coalesce(F.col("text"), F.lit("")))
    sized = kept(documents.select("doc_id", "source", text_key.alias("text_key"), count_words(F.col("text")).alias("size")), "mixing")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, share, most).withColumnRenamed("source", "of")
    shards = F.greatest(F.lit(1), F.ceil(F.col("all_words") / shard_words)).cast("long")
    # As many shards as have many blocks of the source, but no more of its words in one than a shard has.
    enough = F.greatest(F.floor(F.col("target") / (block_words * MANY_BLOCKS)), F.ceil(F.col("source_size") / shard_words), F.lit(1))
    own_shards = F.least(shards, enough).cast("long")
    dealt = (
        sized.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("order", F.xxhash64(F.lit(seed), "doc_id", "text_key"))
        .withColumn("own_shards", own_shards)
        .withColumn("turn", F.pmod(F.xxhash64("order"), F.col("own_shards")))
        .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "source") % shards + F.col("turn"), shards))
        .select("doc_id", "source", "text_key", "size", "source_size", "target", "order", "shard", "own_shards", "turn")
    )
    # A large source of which little is wanted gets whole blocks in some of its shards, as its even share of each would round to nothing.
    even = F.first("target") / F.first("own_shards") / block_words
    in_turn = block_words * (F.floor((F.first("turn") + 1) * even + 1e-9) - F.floor(F.first("turn") * even + 1e-9))
    by_size = F.try_divide(F.sum("size") * F.first("target"), F.first("source_size"))
    thin = (F.first("own_shards") > 1) & (even < MANY_BLOCKS / 2)
    votes = dealt.groupBy("shard", "source").agg(F.coalesce(F.when(thin, in_turn.cast("double")).otherwise(by_size), F.lit(0.0)).alias("votes"))
    quotas = apportion(votes, block_words).select(F.col("shard").alias("in_shard"), F.col("source").alias("of"), "blocks")

    row = Window.partitionBy("shard", "source")
    placed = (
        dealt.withColumn("words", F.sum("size").over(row))
        .withColumn("ends", F.sum("size").over(row.orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("begins", F.col("ends") - F.col("size"))
    )
    there = F.greatest(F.lit(1), F.ceil(F.col("words") / block_words)).cast("long")
    joined = (
        placed.join(quotas, (F.col("shard") == F.col("in_shard")) & F.col("source").eqNullSafe(F.col("of")))
        .withColumn("there", there)
        .withColumn("quota", F.least(F.col("blocks"), F.floor(F.col("there") * most)).cast("long"))
        .withColumn("rest", F.col("quota") % F.col("there"))
        .withColumn("start", F.pmod(F.xxhash64(F.lit(seed), "shard", "source"), F.col("there")))
    )
    whole = F.floor(F.col("quota") / F.col("there")).cast("long") * F.col("size")
    run_ends = F.col("start") + F.col("rest")
    run = _overlap(F.col("start") * block_words, F.least(run_ends, F.col("there")) * block_words)
    round_the_end = _overlap(F.lit(0), (run_ends - F.col("there")) * block_words)
    return joined.select(
        "doc_id", "text_key", "size", "source_size", "target", (whole + run + round_the_end).cast("long").alias("taken")
    )
