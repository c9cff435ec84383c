"""Search nearest vectors with a forest of hash prefixes.

Each tree gives a vector a long string of bits, one for the side of each random
plane that it lies on, and keeps all strings in a sorted array. A query goes
down every tree to the vectors that share the longest prefix with it. Then it
goes up in all trees at once, to shorter and shorter prefixes, until the trees
together hold enough candidates. Those are compared exactly.

The largest inner product becomes the smallest angle by one more component,
which fills every vector up to the largest length.

Vectors are dealt into blocks that each have a forest, and queries into blocks
as well, so a task's memory doesn't depend on how many there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BITS = 32


class Forest:
    """Sorted arrays of hash strings for the rows of a matrix."""

    def __init__(self, vectors: np.ndarray, longest: float, trees: int, seed: int = 5):
        self.vectors = vectors
        fill = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
        planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1] + 1, BITS))
        self.planes = planes
        strings = [self._strings(np.c_[vectors, fill], plane) for plane in planes]
        self.orders = [np.argsort(s, kind="stable") for s in strings]
        self.sorted = [s[o] for s, o in zip(strings, self.orders, strict=True)]

    @staticmethod
    def _strings(vectors: np.ndarray, plane: np.ndarray) -> np.ndarray:
        return ((vectors @ plane > 0) * (np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64))).sum(axis=1, dtype=np.uint64)

    def candidates(self, queries: np.ndarray, least: int):
        """For each query the rows with the longest prefixes, ``least`` of them or more (all, if fewer)."""
        strings = [self._strings(np.c_[queries, np.zeros(len(queries))], plane) for plane in self.planes]
        waiting = np.arange(len(queries))
        for length in range(BITS, -1, -1):
            rest = np.uint64(BITS - length)
            low = [(s[waiting] >> rest) << rest for s in strings]
            first = [np.searchsorted(t, x) for t, x in zip(self.sorted, low, strict=True)]
            last = [np.searchsorted(t, x + (np.uint64(1) << rest)) for t, x in zip(self.sorted, low, strict=True)]
            # A row can be in several trees, so count distinct rows once the sum is large enough.
            enough = np.flatnonzero(sum(b - a for a, b in zip(first, last, strict=True)) >= min(least, len(self.vectors)))
            done = []
            for i in enough:
                held = np.zeros(len(self.vectors), bool)
                for order, a, b in zip(self.orders, first, last, strict=True):
                    held[order[a[i] : b[i]]] = True
                if length == 0 or held.sum() >= least:
                    done.append(i)
                    yield waiting[i], np.flatnonzero(held)
            waiting = np.delete(waiting, done)
            if not len(waiting):
                return


def _nearest(found: np.ndarray, scores: np.ndarray, ids: np.ndarray, top: int) -> np.ndarray:
    """The places of the ``top`` largest scores, ties to the smaller id."""
    if len(scores) > top:
        enough = np.flatnonzero(scores >= np.partition(scores, -top)[-top])
        return enough[np.lexsort((ids[found[enough]], -scores[enough]))][:top]
    return np.lexsort((ids[found], -scores))


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    top: int = 20,
    trees: int = 12,
    share: float = 0.7,
    block: int = 8192,
) -> DataFrame:
    """The ``top`` vectors with the largest inner products for every query.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id, rank,
    vec_id, score``; a query never finds its own vec_id, and ties go to the
    smaller one. ``share`` is the part of the vectors that a query is compared
    with at least. It sets the recall: vectors in clusters need little, while
    0.7 finds over 0.9 of the neighbours even among random directions.

    Vectors that are null, zero or have null or non-finite components take no
    part. Of rows that repeat a vec_id, the smallest vector counts. Vectors of
    different lengths never meet.
    """

    def usable(table: DataFrame) -> DataFrame:
        bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        some = F.exists("embedding", lambda x: x != 0)
        return table.select("vec_id", "embedding").where("vec_id is not null and embedding is not null").where(~bad & some).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    rows, asked = usable(vectors), usable(queries)
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    n, longest = rows.agg(F.count("*"), F.max(length)).first()
    blocks, query_blocks = max(1, -(-n // block)), max(1, -(-asked.count() // block))
    numbers = lambda count: F.sequence(F.lit(0), F.lit(count - 1))
    dealt = rows.select(
        F.lit(False).alias("query"), "vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("i"), F.explode(numbers(query_blocks)).alias("j")
    )
    sent = asked.select(
        F.lit(True).alias("query"), "vec_id", "embedding", F.explode(numbers(blocks)).alias("i"), F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int").alias("j")
    )

    def searched(table: pa.Table) -> pa.Table:
        is_query, ids = table["query"].to_numpy(), table["vec_id"].to_numpy()
        flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        matrix = flat.reshape(len(ids), -1)
        own, own_ids, asked_ids = matrix[~is_query], ids[~is_query], ids[is_query]
        out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
        if len(own) and len(asked_ids):
            targets = matrix[is_query]
            for q, found in Forest(own, longest, trees).candidates(targets, max(top + 1, int(share * len(own)))):
                found = found[own_ids[found] != asked_ids[q]]
                scores = own[found] @ targets[q]
                best = _nearest(found, scores, own_ids, top)
                for column, values in zip(out, (np.full(len(best), asked_ids[q]), own_ids[found[best]], scores[best]), strict=True):
                    column.append(values)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, out), strict=True)))

    groups = dealt.unionByName(sent).groupBy(F.size("embedding").alias("size"), "i", "j")
    found = groups.applyInArrow(searched, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
