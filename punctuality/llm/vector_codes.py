"""Compress vectors to four bytes, one for each quarter, by learned codebooks.

Components become whole numbers, so sums and distances are exact and every run
gives the same codes. Each quarter has a codebook of 256 entries. Rounds of
assigning every quarter to its nearest entry and moving the entries to the mean follow.

Most quarters needn't be compared with all entries again. Each keeps a lower bound for
every block of entries: how far the nearest of them was, and in which round that was
measured. All earlier codebooks are kept too, so it is known how far an entry has really
moved since then. That is less than the sum of its moves where it went to and fro. An entry can have come nearer by
that much at most; only blocks that could now hold the nearest entry are measured again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.llm.tables import kept, widened

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Components are held within this, so that distances fit a long: 64 for a component of 65536.
LARGEST = 1 << 26
#: Entries that share a bound. Vectors that are compared at once.
BLOCK, TOGETHER = 32, 2048


def distances(vectors: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all vectors to all entries, both of whole numbers."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(entries).max(initial=0))
    # Doubles hold these sums exactly and multiply faster.
    kind = np.float64 if 4 * int(largest) ** 2 * vectors.shape[1] < 1 << 53 else np.int64
    x, c = vectors.astype(kind), entries.astype(kind)
    return (x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)


class _Search:
    """Finds the nearest entry of one quarter's newest codebook, with bounds from earlier ones."""

    def __init__(self, history: list[np.ndarray]):
        self.entries, self.now = history[-1], len(history) - 1
        self.blocks = [slice(i, i + BLOCK) for i in range(0, len(self.entries), BLOCK)]
        # How far the entry of each block that moved most since each round is from where it was then.
        moved = [np.sqrt(((self.entries - then).astype(float) ** 2).sum(axis=1)) for then in history]
        self.moved = np.array([[far[block].max() for block in self.blocks] for far in moved])

    def nearest(self, vectors: np.ndarray, bounds: np.ndarray, rounds: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(codes, squared distances) of the nearest entries, the first of equally near ones.

        ``codes`` are the last ones. ``bounds`` and ``rounds``, by vector and
        block, are brought up to date in place; a negative round means that the
        block was never measured.
        """
        own = ((vectors - self.entries[codes]) ** 2).sum(axis=1)
        least = np.where(rounds < 0, -1.0, bounds - self.moved[rounds, np.arange(len(self.blocks))])
        # Rounding may not hide an entry that is just as near.
        open_ = least <= np.sqrt(own.astype(float))[:, None] * (1 + 1e-6) + 1e-3
        best, best_codes = own.copy(), codes.astype(np.int64)
        for k, block in enumerate(self.blocks):
            rows = np.flatnonzero(open_[:, k])
            if not len(rows):
                continue
            found = distances(vectors[rows], self.entries[block])
            first = found.argmin(axis=1)
            near = found[np.arange(len(rows)), first].astype(np.int64)
            bounds[rows, k], rounds[rows, k] = np.sqrt(near.astype(float)) * (1 - 1e-6), self.now
            code = first + block.start
            better = (near < best[rows]) | ((near == best[rows]) & (code < best_codes[rows]))
            best[rows[better]], best_codes[rows[better]] = near[better], code[better]
        return best_codes, best


def _matrix(column: pa.Array, kind: type, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), width)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(values.ravel(), kind))


def _assigned(rows: DataFrame, history: list[np.ndarray], width: int) -> DataFrame:
    """The rows with ``codes``, ``error``, ``bounds`` and ``rounds`` by the newest codebooks.

    ``history`` has, for each round so far, the codebooks by part, entry and position.
    """
    blocks = -(-history[-1].shape[1] // BLOCK)
    first = "codes" not in rows.columns
    carried = [name for name in rows.columns if name not in ("codes", "error", "bounds", "rounds")]

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [_Search([books[part] for books in history]) for part in range(PARTS)]
        for whole in batches:
            for batch in (whole.slice(at, TOGETHER) for at in range(0, len(whole), TOGETHER)):
                n = len(batch)
                vectors = _matrix(batch["whole"], np.int64, PARTS * width).reshape(n, PARTS, width)
                if first:
                    codes, error = np.zeros((n, PARTS), np.int64), 0
                    bounds, rounds = np.zeros((n, PARTS, blocks), np.float32), np.full((n, PARTS, blocks), -1, np.int8)
                else:
                    codes = _matrix(batch["codes"], np.int64, PARTS)
                    bounds = _matrix(batch["bounds"], np.float32, PARTS * blocks).reshape(n, PARTS, blocks)
                    rounds = np.frombuffer(b"".join(batch["rounds"].to_pylist()), np.int8).reshape(n, PARTS, blocks).copy()
                error = np.zeros(n, np.int64)
                for part, search in enumerate(searches):
                    codes[:, part], near = search.nearest(vectors[:, part], bounds[:, part], rounds[:, part], codes[:, part])
                    error += near
                state = [_lists(codes, pa.int16()), pa.array(error), _lists(bounds.reshape(n, -1), pa.float32())]
                state.append(pa.array([row.tobytes() for row in rounds.reshape(n, -1)], pa.binary()))
                columns = [*(batch[name] for name in carried), *state]
                yield pa.RecordBatch.from_arrays(columns, [*carried, "codes", "error", "bounds", "rounds"])

    kept_columns = rows.select(carried)
    return rows.mapInArrow(assigned, widened(kept_columns, "codes array<short>, error long, bounds array<float>, rounds binary"))


def _moved(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the mean of its parts, rounded down; unused entries stay."""
    entries, width = books.shape[1:]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((PARTS * entries, width + 1), np.int64)
        for batch in batches:
            vectors = _matrix(batch["whole"], np.int64, PARTS * width).reshape(-1, width)
            at = (_matrix(batch["codes"], np.int64, PARTS) + np.arange(PARTS) * entries).ravel()
            np.add.at(sums, at, np.column_stack([vectors, np.ones(len(vectors), np.int64)]))
        used = np.flatnonzero(sums[:, -1])
        place = np.tile(np.arange(width + 1), len(used))
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(used, width + 1)), pa.array(place), pa.array(sums[used].ravel())], ["entry", "place", "n"])

    sums = rows.select("whole", "codes").mapInArrow(summed, "entry long, place long, n long").groupBy("entry", "place").agg(F.sum("n").alias("n"))
    found, total = sums.toArrow(), np.zeros((PARTS * entries, width + 1), np.int64)
    total[found["entry"].to_numpy(), found["place"].to_numpy()] = found["n"].to_numpy()
    counts = total[:, -1:]
    means = np.where(counts > 0, total[:, :-1] // np.maximum(counts, 1), books.reshape(-1, width))
    return means.reshape(books.shape)


def compress_vectors(vectors: DataFrame, scale: int = 1024, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """All columns but ``embedding`` with ``code`` and ``error``, and the codebooks by part, entry and position.

    Components are multiplied by ``scale`` and rounded down. ``code`` has two
    hex digits for each part's entry and ``error`` the squared distance to the
    entries. The first codebooks are the parts of the vectors with the smallest ``vec_id``.

    Left out are vectors that are null, empty or hold null or non-finite
    components, and those whose length is not that of the vector with the smallest vec_id. A
    length that four doesn't divide is filled up with zeros. Components beyond 65536 count as 65536. Null
    ids come last; repeated rows are all returned. Columns named code or error are replaced.
    """
    value = F.col("embedding")
    usable = F.size(value) > 0
    for fault in (lambda x: x.isNull(), lambda x: F.isnan(x), lambda x: F.abs(x) == float("inf")):
        usable &= ~F.exists(value, fault)
    whole = F.transform(value, lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    rows = vectors.drop("code", "error").where(F.coalesce(usable, F.lit(False)))
    others = F.struct(*(name for name in rows.columns if name != "embedding")).alias("row")
    rows = rows.select(others, whole.alias("whole"))
    first = [r.whole for r in rows.orderBy(F.asc_nulls_last("row.vec_id"), "whole").select("whole").limit(ENTRIES).collect()]
    size = len(first[0]) if first else PARTS
    width = -(-size // PARTS)
    zeros = F.array_repeat(F.lit(0), PARTS * width - size)
    rows = kept(rows.where(F.size("whole") == size).withColumn("whole", F.concat("whole", zeros)), "whole-vectors")
    start = np.array([v + [0] * (PARTS * width - size) for v in first if len(v) == size], np.int64).reshape(-1, PARTS, width)
    history = [start.transpose(1, 0, 2).copy()]
    for _ in range(rounds if first else 0):
        rows = kept(_assigned(rows, history, width), "assigned-vectors")
        history.append(_moved(rows, history[-1]))
    if first:
        rows = _assigned(rows, history, width)
    else:
        rows = rows.withColumns({"codes": F.array().cast("array<short>"), "error": F.lit(0).cast("long")})
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c.cast("long")), 2, "0"))), "")
    return rows.select("row.*", code.alias("code"), "error"), history[-1]


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components, comma-joined, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
