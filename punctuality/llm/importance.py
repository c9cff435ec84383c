"""Draw the documents that resemble a target collection most, by importance resampling.

Every run of one to three consecutive words is a feature and falls into one of a
fixed number of buckets. How much commoner a bucket is in the target than in the
corpus is its gain; a document's weight is the sum of its features' gains. Random noise,
fixed by a seed and the document's id, turns the highest scores into a random draw by weight.

The corpus isn't sorted to find them. The scores are written once, then
rows above a threshold are counted exactly, again and again, until the cutoff is known; rows
that tie there are told apart by doc_id. Only the drawn rows are ranked, each task ranking one range.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctuality.llm.tables import kept
from punctuality.llm.words import SLICE, text_bytes

BUCKETS, SHORTEST = 10_000, 20
#: Bytes that belong to words once A-Z are a-z: digits, letters and all bytes of other characters.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
#: Words up to this length have their checksum worked out side by side, others one by one.
SHORT = 24
#: Rows that a task ranks, about, and thresholds that one job counts at.
RANKED_TOGETHER, THRESHOLDS = 200_000, 15


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC = _byte_table()


def _after_zeros(values: np.ndarray) -> np.ndarray:
    return CRC[values & 255] ^ (values >> np.uint32(8))


def _shift_tables() -> np.ndarray:
    """For n below 64, and then for 64, 128, 256 ...: what each byte of a checksum becomes when n more bytes follow."""
    by_byte = (np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32))[:, None]).astype(np.uint32)
    tables = [by_byte]
    for _ in range(63):
        tables.append(_after_zeros(tables[-1]))
    doubled = _after_zeros(tables[-1])
    for _ in range(26):
        tables.append(doubled)
        doubled = _looked_up(doubled, doubled)
    return np.stack(tables)


def _looked_up(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    return table[0][values & 255] ^ table[1][values >> 8 & 255] ^ table[2][values >> 16 & 255] ^ table[3][values >> 24]


SHIFTS = _shift_tables()
FLAT = SHIFTS[:64].transpose(1, 0, 2).reshape(4, -1).copy()


def shifted(checksums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What crc32 checksums become when as many bytes follow, before those bytes' own checksum is added."""
    at = (lengths & 63) << 8
    out = FLAT[0][at + (checksums & 255)] ^ FLAT[1][at + (checksums >> 8 & 255)] ^ FLAT[2][at + (checksums >> 16 & 255)] ^ FLAT[3][at + (checksums >> 24)]
    for k in range(int(lengths.max(initial=0)).bit_length() - 6):
        far = np.flatnonzero(lengths >> (6 + k) & 1)
        out[far] = _looked_up(SHIFTS[64 + k], out[far])
    return out


def _word_checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    found = np.empty(len(starts), np.uint32)
    order = np.argsort(np.minimum(lengths, SHORT + 1), kind="stable")
    sizes = lengths[order]
    short = order[: np.searchsorted(sizes, SHORT, "right")]
    values, begins = np.full(len(short), 0xFFFFFFFF, np.uint32), starts[short]
    for k in range(SHORT):
        first = np.searchsorted(sizes[: len(short)], k, "right")
        if first == len(short):
            break
        part = values[first:]
        values[first:] = CRC[(part ^ data[begins[first:] + k]) & 255] ^ (part >> np.uint32(8))
    found[short] = ~values
    for i in order[len(short) :].tolist():
        found[i] = zlib.crc32(data[starts[i] : starts[i] + lengths[i]])
    return found


def feature_buckets(texts: pa.Array, buckets: int = BUCKETS) -> Iterator[tuple[int, int, np.ndarray]]:
    """(row, number of words, bucket of every feature) for each text.

    A feature's bucket is the crc32 of its bytes. The checksum of several
    words follows from those of the single ones, so each byte is read once.
    """
    data, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        last = min(len(texts), max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE, "right")) - 1))
        part, bounds = LOWER[data[offsets[row] : offsets[last]]], offsets[row : last + 1] - offsets[row]
        word = np.zeros(len(part) + 2, np.int8)
        word[1:-1] = IN_WORD[part]
        change = np.diff(word)
        # A text's end also ends its last word, whatever the next text begins with.
        inner = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(part))]
        joined = np.unique(inner[(word[inner] == 1) & (word[inner + 1] == 1)])
        starts = np.sort(np.concatenate([np.flatnonzero(change == 1), joined]))
        lengths = np.sort(np.concatenate([np.flatnonzero(change == -1), joined])) - starts
        ones = _word_checksums(part, starts, lengths)
        after_blank = shifted(np.full(len(ones), zlib.crc32(b" "), np.uint32), lengths) ^ ones
        twos = shifted(ones[:-1], lengths[1:] + 1) ^ after_blank[1:]
        threes = shifted(twos[:-1], lengths[2:] + 1) ^ after_blank[2:]
        of = [(found % np.uint32(buckets)).astype(np.int64) for found in (ones, twos, threes)]
        ends, begin = np.searchsorted(starts, bounds[1:]).tolist(), 0
        for end in ends:
            yield row, end - begin, np.concatenate([found[begin : max(begin, end - k)] for k, found in enumerate(of)])
            row, begin = row + 1, end


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, found in feature_buckets(batch["text"], buckets):
                total += np.bincount(found, minlength=buckets)
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], ["bucket", "n"])

    summed = texts.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(buckets, np.int64)
    found[summed["bucket"].to_numpy()] = summed["n"].to_numpy()
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much commoner each bucket is in the target, rounded down; one is added to every count."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    ratios = [((t + 1.0) * all_corpus) / ((c + 1.0) * all_target) for c, t in zip(corpus.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weighed(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((3, len(batch)), np.int64)
            for row, words, found in feature_buckets(batch["text"], len(gains)):
                out[:, row] = words, len(found), gains[found].sum()
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, out)], ["doc_id", "n_words", "n_features", "weight"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(summed, f"doc_id {kind}, n_words long, n_features long, weight long")


def noise(seed: int) -> Column:
    """1000 times a random number of the standard Gumbel distribution, rounded down, fixed by seed and doc_id."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def highest_cutoff(rows: DataFrame, column: str, wanted: int) -> tuple[int, int]:
    """The least number ``c`` such that at most ``wanted`` rows are above it, and how many are.

    Each job counts the rows above some evenly spaced thresholds, which halves
    the range in question several times.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    low, above = low - 1, {high: 0}
    # More than ``wanted`` rows are above ``low``, at most that many are above ``high``.
    while high - low > 1:
        steps = sorted({low + (high - low) * k // (THRESHOLDS + 1) for k in range(1, THRESHOLDS + 1)} - {low})
        counts = rows.agg(*(F.count_if(F.col(column) > F.lit(step)).alias(str(k)) for k, step in enumerate(steps))).first()
        above |= dict(zip(steps, counts, strict=True))
        low = max([low, *(step for step in steps if above[step] > wanted)])
        high = min([high, *(step for step in steps if above[step] <= wanted)])
    return high, above[high]


def ranked(rows: DataFrame, order: list[Column], n: int) -> DataFrame:
    """``n`` rows with their ``rank`` from 1 in the given order; each task numbers one range of them."""
    names = rows.columns

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            numbers = pa.array(np.arange(place + 1, place + len(batch) + 1))
            place += len(batch)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([part] * len(batch), pa.int64()), numbers], [*names, "part", "place"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + ", part long, place long"
    ranges = rows.repartitionByRange(max(1, math.ceil(n / RANKED_TOGETHER)), *order).sortWithinPartitions(*order)
    found = kept(ranges.mapInArrow(numbered, schema), "ranges")
    sizes = sorted(map(tuple, found.groupBy("part").agg(F.max("place")).collect()))
    before = np.cumsum([0, *(size for _, size in sizes)]).tolist()
    offsets = rows.sparkSession.createDataFrame([(part, at) for (part, _), at in zip(sizes, before[:-1], strict=True)], "part long, before long")
    return found.join(offsets, "part").select(*names, (F.col("before") + F.col("place")).alias("rank"))


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42, shortest: int = SHORTEST) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every document.

    Of the documents with ``shortest`` words or more, ``percent`` in a hundred are
    drawn: those with the highest score, ties going to the smaller doc_id, a
    whole number. ``rank`` counts them from 1; it is null for all others. A null text
    counts as empty, a null doc_id as smaller than all. Rows that repeat a doc_id
    with the same score are each drawn for themselves, in no particular order.
    Other columns are not read.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    scored = weighed(documents, gains).withColumn("score", F.col("weight") + noise(seed))
    scored = kept(scored.withColumn("__id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))), "scores")
    long_enough = scored.where(F.col("n_words") >= shortest)
    wanted = percent * long_enough.count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    cutoff, above = highest_cutoff(long_enough, "score", wanted)
    ties = long_enough.where(F.col("score") == cutoff).select((-1 - F.col("__id")).alias("later"))
    # Turned round, so that the smallest ids are the highest numbers.
    later, _ = highest_cutoff(ties, "later", wanted - above) if wanted > above else (2**63 - 1, 0)
    drawn = (F.col("n_words") >= shortest) & ((F.col("score") > cutoff) | ((F.col("score") == cutoff) & (-1 - F.col("__id") >= later)))
    first = ranked(scored.where(drawn).select(*columns, "__id"), [F.desc("score"), F.asc("__id"), F.asc("n_features")], wanted)
    rank = F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank")
    return first.select(*columns, rank).unionByName(scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))
