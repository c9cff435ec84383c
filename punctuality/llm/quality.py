"""Score text quality by compression.

One zstandard dictionary is built from good and one from bad labelled text. A
text is compressed in blocks with each of them, and also with none. The better
dictionary saves more bytes; the difference of the two sizes, divided by the
plain size, is the main measure. A logistic curve, fitted on labelled rows that
neither dictionary has seen, turns it into a probability. The curve also takes
how far the text compresses by itself, which gives away repetition, and its
length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from punctuality.llm.logistic import fit_logistic, probability

#: Bytes that are compressed at once; a dictionary helps little beyond that.
BLOCK = 2048
MEASURES = 6


class QualityModel(NamedTuple):
    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def _dictionary(texts: list[bytes], size: int) -> bytes:
    """A dictionary of ``size`` bytes at most; of few texts, the texts themselves."""
    blocks = [text[i : i + BLOCK] for text in texts for i in range(0, len(text), BLOCK)]
    try:
        return zstandard.train_dictionary(size, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[-size:] or b"\n" * 8


class _Measures:
    def __init__(self, good: bytes, bad: bytes, level: int = 3):
        setting = {"level": level, "write_checksum": False, "write_content_size": False, "write_dict_id": False}
        self.plain = zstandard.ZstdCompressor(**setting)
        self.good, self.bad = (zstandard.ZstdCompressor(dict_data=self._loaded(d, level), **setting) for d in (good, bad))

    @staticmethod
    def _loaded(content: bytes, level: int) -> zstandard.ZstdCompressionDict:
        loaded = zstandard.ZstdCompressionDict(content)
        loaded.precompute_compress(level=level)
        return loaded

    def of(self, text: bytes) -> tuple[float, ...]:
        plain = good = bad = 1
        for i in range(0, len(text), BLOCK):
            block = text[i : i + BLOCK]
            plain += len(self.plain.compress(block))
            good += len(self.good.compress(block))
            bad += len(self.bad.compress(block))
        saved = (bad - good) / plain
        ratio = plain / (len(text) + 10)
        length = np.log(len(text) + 10)
        return 1.0, 10 * saved, 3 * ratio, ratio * ratio, length, 100 / (len(text) + 20)


def fit_quality(labelled: list[tuple[str, int]], dictionary: int = 112_640) -> QualityModel:
    """Fit on texts with their labels, 1 for good and 0 for bad.

    Two thirds of the texts make the dictionaries, of ``dictionary`` bytes at
    most, and one third the curve.
    """
    texts = {label: [text.encode() for text, own in labelled if own == label] for label in (0, 1)}
    seen = {label: [t for i, t in enumerate(found) if i % 3] or found for label, found in texts.items()}
    rest = {label: found[::3] for label, found in texts.items()}
    good, bad = _dictionary(seen[1], dictionary), _dictionary(seen[0], dictionary)
    measured = _Measures(good, bad)
    x = np.array([measured.of(t) for label in (0, 1) for t in rest[label]]).reshape(-1, MEASURES)
    y = np.repeat([0.0, 1.0], [len(rest[0]), len(rest[1])])
    return QualityModel(good, bad, tuple(fit_logistic(x, y).tolist()))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for each row: how likely its whole text is good, from 0 to 1.

    Null counts as empty; an empty text gets a score like any other. Columns
    other than doc_id and text are not read.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measured, weights = _Measures(model.good, model.bad), np.array(model.weights)
        for batch in batches:
            x = np.array([measured.of((text.as_py() or "").encode()) for text in batch["text"]]).reshape(-1, MEASURES)
            score = pa.array(probability(x, weights))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], score], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double")
