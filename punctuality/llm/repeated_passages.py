"""Remove passages that stand elsewhere too, exact to the byte.

Every string of ``length`` bytes that starts at two places is found, and all its
bytes are removed at each. To compare all suffixes of a large corpus would move
every text many times over, so the work is narrowed first:

1. **Anchors.** Of all places where a core of some bytes can start within a
   string of the full length, the one with the smallest hash is its anchor.
   Equal strings have the same anchor, so repeats are looked for only around
   anchors. An anchor's surroundings hold all strings that it can stand for.
2. **Equal surroundings** are repeated as a whole; counting their hashes is enough.
3. **Suffix arrays.** Where the same core has different surroundings, a repeat
   begins or ends. There, the suffixes that start at the cores, and those that
   lead up to them backwards, are sorted. Two surroundings share a string that
   starts d bytes before the core if they share d bytes backwards and the rest
   forwards, which both orders tell.

A core with very many different surroundings would outgrow a task. Its strings
are halved by how far before the core they start. Those of one half have more
bytes in common than the core, which divides the crowd; halves go on being
divided until every group is small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.llm.suffixes import shared_prefixes, sort_suffixes
from punctuality.llm.tables import kept, passing, widened
from punctuality.llm.words import mixed

#: Surroundings that are sorted together, about, and different ones with the same common part that may be.
TOGETHER, CROWD = 4096, 20_000


def core_size(length: int) -> int:
    """Bytes of a core: long enough to be rare, short enough that anchors lie far apart."""
    return min(128, length // 3)


def anchors(text: bytes, length: int) -> np.ndarray:
    """The anchors of all strings of ``length`` bytes."""
    if len(text) < length:
        return np.zeros(0, np.int64)
    size = core_size(length)
    width, n = length - size + 1, len(text) - size + 1
    eights = np.ndarray((n,), "<u8", text, strides=(1,))
    # The place in the low half makes the leftmost of equal hashes the smallest.
    keys = (mixed(eights) & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max)
    blocks[:n] = keys
    blocks = blocks.reshape(-1, width)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    from_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    smallest = np.minimum(from_right[: n - width + 1], from_left[width - 1 : n])
    return np.unique((smallest & np.uint64(0xFFFFFFFF)).astype(np.int64))


def _anchored(documents: DataFrame, length: int) -> DataFrame:
    """``doc_id, text_key, place, core, around``: hashes of every anchor's core and surroundings, 128 bits together."""

    size = core_size(length)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, cores, arounds = [], [], [], []
            for row, text in enumerate(batch["text"]):
                text = text.as_py() or b""
                for place in anchors(text, length).tolist():
                    begin = max(0, place + size - length)
                    rows.append(row)
                    places.append(place)
                    cores.append(xxhash.xxh3_64_intdigest(text[place : place + size]))
                    arounds.append(xxhash.xxh3_64_intdigest(text[begin : place + length], seed=place - begin + 1))
            rows = pa.array(rows, pa.int64())
            hashes = [pa.array(np.array(values, np.uint64).view(np.int64)) for values in (cores, arounds)]
            columns = [batch["doc_id"].take(rows), batch["text_key"].take(rows), pa.array(places, pa.int64()), *hashes]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "place", "core", "around"])

    rows = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(found, widened(rows.drop("text"), "place long, core long, around long"))


def repeated_starts(surroundings: list[bytes], cores: list[int], length: int, low: int, high: int) -> Iterator[tuple[int, int, int]]:
    """(number, first, last): runs of distances before the core at which a string starts that others have too.

    Distances from ``low`` to ``high`` are looked at.
    """
    onward = [text[core:] for text, core in zip(surroundings, cores, strict=True)]
    backward = [text[:core][::-1] for text, core in zip(surroundings, cores, strict=True)]
    orders = [(order := sort_suffixes(suffixes), shared_prefixes(suffixes, order)) for suffixes in (onward, backward)]
    n = len(surroundings)
    repeated = np.zeros((n, high + 2), np.int8)
    for d in range(low, high + 1):
        same = np.empty((2, n), np.int64)
        for numbers, (order, shared), needed in zip(same, orders, (length - d, d), strict=True):
            numbers[order] = np.cumsum(shared < needed)
        _, kind, count = np.unique(same[0] * (n + 1) + same[1], return_inverse=True, return_counts=True)
        repeated[:, d] = count[kind] > 1
    changes = np.diff(repeated, axis=1, prepend=0)
    numbers, firsts = np.nonzero(changes == 1)
    return zip(numbers.tolist(), firsts.tolist(), (np.nonzero(changes == -1)[1] - 1).tolist(), strict=True)


def _cut_out(documents: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``core, doc_id, text_key, place, begins, around``: the surroundings of the wanted anchors, as bytes."""
    keys, size = ["doc_id", "text_key"], core_size(length)
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text"))
    by_text = wanted.groupBy(*keys).agg(F.collect_list(F.struct("place", "core")).alias("anchors"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, out = [], []
            for row, (text, own) in enumerate(zip(batch["text"], batch["anchors"], strict=True)):
                text = text.as_py()
                for anchor in own.as_py():
                    begin = max(0, anchor["place"] + size - length)
                    rows.append(row)
                    out.append((anchor["place"], anchor["core"], begin, text[begin : anchor["place"] + length]))
            columns = list(zip(*out, strict=True)) or [[]] * 4
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            arrays = [pa.array(values, kind) for values, kind in zip(columns, kinds, strict=True)]
            ids = [batch[key].take(pa.array(rows, pa.int64())) for key in keys]
            yield pa.RecordBatch.from_arrays([*ids, *arrays], [*keys, "place", "core", "begins", "around"])

    # Structs are equal where both have a null doc_id. Rows repeated as a whole have equal texts, of which one is enough.
    row = F.struct(*keys).alias("__row")
    joined = texts.select("*", row).join(by_text.select(row, "anchors"), "__row").drop("__row")
    return joined.mapInArrow(cut, widened(texts.drop("text"), "place long, core long, begins long, around binary")).dropDuplicates([*keys, "place"])


def _divided(edges: DataFrame, length: int, crowd: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Surroundings with ranges of distances to look at, such that few share a common part; and spans found on the way.

    The strings that start ``low`` to ``high`` bytes before a core have ``part``
    in common, and together they make up ``all``. Where that is the same at two
    places, all these strings are repeated, and one place goes on for the rest.
    """
    ids, ready, spans = ["doc_id", "text_key", "place", "begins", "around"], [], []
    ranges = edges.select(*ids, F.lit(0).alias("low"), F.lit(length - core_size(length)).alias("high"), F.col("core").alias("part"))
    while True:
        crowded = kept(ranges.groupBy("low", "part").count().where(F.col("count") > crowd).drop("count"), "crowded")
        if crowded.isEmpty():
            return [*ready, ranges], spans
        ready.append(ranges.join(crowded, ["low", "part"], "left_anti"))
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        halves = F.array(F.struct("low", middle.alias("high")), F.struct((middle + 1).alias("low"), "high"))
        halved = ranges.join(crowded, ["low", "part"], "left_semi").select(*ids, F.explode(halves).alias("half")).select(*ids, "half.*")
        core = (F.col("place") - F.col("begins")).cast("int")
        before = F.least(core, F.col("high"))
        whole = F.substring("around", core - before + 1, before + length - F.col("low"))
        part = F.substring("around", core - F.col("low") + 1, length - F.col("high") + F.col("low"))
        halved = halved.where((core >= F.col("low")) & (F.length(whole) >= length)).withColumns(
            {"part": F.xxhash64(part), "all": F.md5(whole), "first": F.col("place") - before, "end": F.col("place") + length - F.col("low")}
        )
        halved = kept(halved, "halved")
        repeated = kept(halved.groupBy("low", "all").count().where("count > 1").drop("count"), "repeated-halves")
        spans.append(halved.join(repeated, ["low", "all"]).select("doc_id", "text_key", "first", "end"))
        ranges = kept(halved.dropDuplicates(["low", "all"]).select(*ids, "low", "high", "part"), "ranges")


def repeated_spans(documents: DataFrame, length: int = 400, together: int = TOGETHER, crowd: int = CROWD) -> DataFrame:
    """``doc_id, text_key, spans``: the byte ranges (first, end) of each text that strings standing elsewhere cover.

    Texts without any are left out. The ranges of a text can overlap, and the
    last can go beyond its end.
    """
    found = kept(_anchored(documents, length), "anchors")
    same = ["core", "around"]
    around = kept(
        found.groupBy(*same).agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "text_key", "place")).alias("one")), "surroundings"
    )
    cores = kept(around.groupBy("core").agg(F.count("*").alias("different")).where("different > 1"), "cores")
    edges = kept(_cut_out(documents, around.join(cores, "core").select("core", "one.*"), length), "edges")

    def compared(key: tuple, table: pa.Table) -> pa.Table:
        texts, places, begins = table["around"].to_pylist(), table["place"].to_numpy(), table["begins"].to_numpy()
        low, high = (value.as_py() for value in key[:2])
        runs = np.array(list(repeated_starts(texts, (places - begins).tolist(), length, low, high)), np.int64).reshape(-1, 3)
        rows, at = pa.array(runs[:, 0]), places[runs[:, 0]]
        spans = {"first": pa.array(at - runs[:, 2]), "end": pa.array(at - runs[:, 1] + length)}
        return pa.table({"doc_id": table["doc_id"].take(rows), "text_key": table["text_key"].take(rows), **spans})

    ids = documents.select("doc_id").withColumn("text_key", F.lit(0).cast("long"))
    ready, spans = _divided(edges, length, crowd)
    ready = reduce(DataFrame.unionByName, ready)
    # What has the same part is sorted in one group; several parts share a group.
    groups = max(1, -(-ready.count() // together))
    grouped = ready.groupBy("low", "high", F.pmod("part", F.lit(groups)).alias("group"))
    spans.append(grouped.applyInArrow(compared, widened(ids, "first long, end long")))

    repeated = kept(around.where("n > 1").select(*same), "repeated-surroundings")
    first = F.greatest(F.lit(0), F.col("place") + core_size(length) - length).alias("first")
    spans.append(found.join(repeated, same).select("doc_id", "text_key", first, (F.col("place") + length).alias("end")))
    spans = reduce(DataFrame.unionByName, spans)
    return spans.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("first", "end")).alias("spans"))


def _merged(spans: list[dict], size: int) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for first, end in sorted((span["first"], min(span["end"], size)) for span in spans):
        if merged and first <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((first, end))
    return merged


def remove_repeats(documents: DataFrame, length: int = 400, least_words: int = 0, **limits: int) -> DataFrame:
    """The documents without the bytes that repeated strings cover.

    Runs of such bytes with fewer than ``least_words`` words stay.

    Returns all columns of the documents, with ``text`` cut, and ``n_bytes,
    n_removed, n_spans, kept_sha256``: the text's bytes, those removed, in how
    many runs, and a hash of the bytes that stay. Columns of these names are
    replaced. Where a cut leaves part of a character, the text loses that part;
    the hash has it. A null text counts as empty and stays null.
    """
    own = documents.drop("n_bytes", "n_removed", "n_spans", "kept_sha256")
    names = own.columns
    with passing(documents.sparkSession) as lasting:
        spans = lasting(repeated_spans(documents, length, **limits), "repeated-spans")
    row = F.struct(own["doc_id"].alias("doc_id"), F.xxhash64(own["text"]).alias("text_key"))
    joined = own.withColumn("__row", row).join(spans.select(F.struct("doc_id", "text_key").alias("__row"), F.col("spans").alias("__spans")), "__row", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, out = [], []
            for text, spans in zip(batch["text"], batch["__spans"], strict=True):
                data = (text.as_py() or "").encode()
                removed = _merged(spans.as_py() or [], len(data))
                removed = [(a, b) for a, b in removed if len(data[a:b].split()) >= least_words]
                bounds = [0, *(place for span in removed for place in span), len(data)]
                left = b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True))
                texts.append(left.decode(errors="ignore") if text.is_valid else None)
                out.append((len(data), len(data) - len(left), len(removed), hashlib.sha256(left).hexdigest()))
            numbers = [pa.array(values) for values in zip(*out, strict=True)] or [pa.array([], pa.int64())] * 3 + [pa.array([], pa.string())]
            columns = [pa.array(texts, pa.string()) if name == "text" else batch[name] for name in names]
            yield pa.RecordBatch.from_arrays([*columns, *numbers], [*names, "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    schema = widened(own, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return joined.drop("__row").mapInArrow(cut, schema)
