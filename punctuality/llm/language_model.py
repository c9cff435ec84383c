"""Score texts with a hidden Markov language model.

Every word has a sign, which its last letters choose. Hidden states, such as
languages or styles, follow each other as a Markov chain and emit signs; a sign
then emits one of its words by the words' counts. Baum-Welch fits the states:
in each round every part of the corpus computes its expected counts by the
forward and backward recursions, and the counts are summed. A text's likelihood
is exact: the scaled forward recursion over its whole sequence of signs, times
the probability of each word under its sign.

Texts are encoded once, in blocks: the numbers of their words in the block's own
list of words. So a word's corpus counts are joined to one row for each block
that has it, and not to every place where it stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctuality.llm.tables import kept
from punctuality.llm.words import mixed, word_hashes

#: Signs of words; the sign after them stands for a text's end.
SIGNS = 1024
#: Tokens of a block, at least. In larger blocks a word is listed less often.
BLOCK = 1 << 20
#: Longest sequence in training; longer texts are trained on in pieces, and scored as a whole.
PIECE = 512


class HiddenMarkov(NamedTuple):
    start: np.ndarray  # state
    steps: np.ndarray  # state, next state
    signs: np.ndarray  # state, sign


def _encoded(documents: DataFrame, learn: Column) -> DataFrame:
    """Blocks of texts: ``block, ids, learns, ends, tokens, words, signs, counts``.

    ``tokens`` numbers the words of all texts and each text's end; ``ends``
    says where texts end, ``counts`` how often a word stands in texts to learn from.
    """
    names = ["block", "ids", "learns", "ends", "tokens", "words", "signs", "counts"]

    def packed(block: int, ids: list, learns: list, hashes: list, signs: list, lengths: list) -> pa.RecordBatch:
        ends = np.cumsum(lengths)
        words, first, tokens = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        counts = np.bincount(tokens, weights=np.repeat(learns, lengths), minlength=len(words)).astype(np.int64)
        planes = np.ascontiguousarray(tokens.astype(np.uint32)).view(np.uint8).reshape(-1, 4).T.tobytes()
        row = [block, ids, learns, ends, zstandard.compress(planes), words.view(np.int64), np.concatenate(signs)[first], counts]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), *[pa.list_(pa.int64())] * 3]
        return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, kinds, strict=True)], names)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        ids, learns, hashes, signs, lengths, held = [], [], [], [], [], 0
        for batch in batches:
            row = 0
            for words, ends, tails in word_hashes(batch["text"]):
                # Each text gets its end as one more token, with hash 0 and the last sign.
                ids += batch["doc_id"][row : row + len(ends)].to_pylist()
                learns += batch["learn"][row : row + len(ends)].to_pylist()
                hashes.append(np.insert(words, ends, 0))
                signs.append(np.insert((mixed(tails) % np.uint64(SIGNS)).astype(np.int64), ends, SIGNS))
                lengths += (np.diff(ends, prepend=0) + 1).tolist()
                held, row = held + len(hashes[-1]), row + len(ends)
                if held >= BLOCK:
                    yield packed(block, ids, learns, hashes, signs, lengths)
                    block += 1
                    ids, learns, hashes, signs, lengths, held = [], [], [], [], [], 0
        if held:
            yield packed(block, ids, learns, hashes, signs, lengths)

    schema = "block long, ids array<long>, learns array<boolean>, ends array<long>, tokens binary, words array<long>, signs array<long>, counts array<long>"
    return documents.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn")).mapInArrow(encoded, schema)


def _numbers(batch: pa.RecordBatch, name: str, row: int = 0) -> np.ndarray:
    return batch[name][row].values.to_numpy(zero_copy_only=False)


def _tokens(batch: pa.RecordBatch, row: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(batch["tokens"][row].as_py()), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view(np.uint32).ravel()


def _forward(model: HiddenMarkov, signs: np.ndarray, starts: np.ndarray, lengths: np.ndarray, keep: bool):
    """Scaled forward recursion over many sequences at once.

    Returns each sequence's log likelihood and, if ``keep``, the state
    probabilities and the scale at each place.
    """
    order = np.argsort(-lengths, kind="stable")
    begins, sizes = starts[order], lengths[order]
    emit = np.ascontiguousarray(model.signs.T)
    logs, states = np.zeros(len(sizes)), None
    alphas, scales = (np.zeros((len(signs), len(model.start))), np.ones(len(signs))) if keep else (None, None)
    active = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), "right") if len(sizes) else []
    for t, n in enumerate(active):
        at = begins[:n] + t
        states = (np.broadcast_to(model.start, (n, len(model.start))) if t == 0 else states[:n] @ model.steps) * emit[signs[at]]
        scale = states.sum(axis=1)
        states = states / scale[:, None]
        logs[:n] += np.log(scale)
        if keep:
            alphas[at], scales[at] = states, scale
    found = np.empty(len(sizes))
    found[order] = logs
    return found, alphas, scales


def expected_counts(model: HiddenMarkov, signs: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Baum-Welch's expected counts of starts, steps and signs, in one row, and the log likelihood at its end."""
    logs, alphas, scales = _forward(model, signs, starts, lengths, keep=True)
    k = len(model.start)
    order = np.argsort(-lengths, kind="stable")
    begins, sizes = starts[order], lengths[order]
    emit = np.ascontiguousarray(model.signs.T)
    steps = np.zeros((k, k))
    after = np.ones((len(sizes), k))
    for t in range(int(sizes[0]) - 1 if len(sizes) else -1, 0, -1):
        n = int(np.searchsorted(-sizes, -t, "left"))  # sequences with a place t
        at = begins[:n] + t
        coming = after[:n] * emit[signs[at]] / scales[at][:, None]
        steps += alphas[at - 1].T @ coming
        # From here on alphas hold the probability of a state given the whole sequence.
        alphas[at] *= after[:n]
        after[:n] = coming @ model.steps.T
    alphas[begins] *= after
    signs_of = np.stack([np.bincount(signs, weights=alphas[:, j], minlength=model.signs.shape[1]) for j in range(k)])
    return np.concatenate([alphas[begins].sum(axis=0), (steps * model.steps).ravel(), signs_of.ravel(), [logs.sum()]])


def fit_states(encoded: DataFrame, sign_counts: np.ndarray, states: int, rounds: int, seed: int = 3) -> HiddenMarkov:
    """Baum-Welch over all texts to learn from. Only the model itself comes to the driver."""
    random = np.random.default_rng(seed)
    share = (sign_counts + 0.1) / (sign_counts + 0.1).sum()
    uneven = share * random.uniform(0.5, 1.5, (states, len(share)))
    model = HiddenMarkov(
        np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states), uneven / uneven.sum(axis=1, keepdims=True)
    )
    for _ in range(rounds):

        def counted(batches: Iterator[pa.RecordBatch], model: HiddenMarkov = model) -> Iterator[pa.RecordBatch]:
            total = 0.0
            for batch in batches:
                for row in range(len(batch)):
                    signs, ends = _numbers(batch, "signs", row)[_tokens(batch, row)], _numbers(batch, "ends", row)
                    learned = _numbers(batch, "learns", row).astype(bool)
                    begins, sizes = np.r_[0, ends[:-1]][learned], np.diff(ends, prepend=0)[learned]
                    pieces = -(-sizes // PIECE)
                    offsets = (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * PIECE
                    lengths = np.minimum(PIECE, np.repeat(sizes, pieces) - offsets)
                    if len(lengths):
                        total = total + _of_learned(model, signs, np.repeat(begins, pieces) + offsets, lengths)
            if not np.isscalar(total):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

        parts = encoded.select("learns", "ends", "tokens", "signs").mapInArrow(counted, "place long, value double")
        found = {row.place: row.value for row in parts.groupBy("place").agg(F.sum("value").alias("value")).collect()}
        if not found:
            break
        sums = np.array([found[i] for i in range(len(found))])[:-1]
        start, steps, signs = np.split(sums, [states, states + states**2])
        steps, signs = steps.reshape(states, states) + 0.1, signs.reshape(states, -1) + 0.1 * share
        model = HiddenMarkov((start + 0.1) / (start + 0.1).sum(), steps / steps.sum(axis=1, keepdims=True), signs / signs.sum(axis=1, keepdims=True))
    return model


def _of_learned(model: HiddenMarkov, signs: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expected counts of some sequences, put side by side so that no other text's signs are counted."""
    begins = np.cumsum(lengths) - lengths
    places = np.repeat(starts - begins, lengths) + np.arange(lengths.sum())
    return expected_counts(model, signs[places], begins, lengths)


def score_texts(documents: DataFrame, learn: Column, states: int = 8, rounds: int = 6) -> DataFrame:
    """Log10 probabilities of every text, learned from the rows for which ``learn`` holds.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``, one
    row for each input row. Tokens are the words, with A-Z as a-z, and one end.
    ``n_known`` counts the tokens that the learned texts have, ``train_tokens``
    all tokens of those. ``base_score`` adds up the tokens' logarithms by their
    counts alone, with one added to each; ``score`` is the model's. A null text
    is empty and has only its end. Other columns are not read.
    """
    encoded = kept(_encoded(documents, learn), "encoded")
    listed = encoded.select("block", F.posexplode(F.arrays_zip("words", "signs", "counts")).alias("place", "w")).select("block", "place", "w.*")
    counts = listed.groupBy("words").agg(F.sum("counts").alias("count"), F.first("signs").alias("sign")).where(F.col("count") > 0)
    counts = kept(counts, "word-counts")
    by_sign = {row.sign: (row.n, row.v) for row in counts.groupBy("sign").agg(F.sum("count").alias("n"), F.count("*").alias("v")).collect()}
    all_of, distinct = np.array([by_sign.get(i, (0, 0)) for i in range(SIGNS + 1)], float).T
    all_tokens, all_words = all_of.sum(), distinct.sum()
    model = fit_states(encoded, all_of, states, rounds)
    # A text's end is the only token with its sign; other signs keep some room for unknown words.
    room = all_of + distinct + 1
    room[SIGNS] = all_of[SIGNS] + 1

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                signs, tokens, ends = _numbers(batch, "signs", row), _tokens(batch, row), _numbers(batch, "ends", row)
                count = np.zeros(len(signs))
                known = batch["known"][row].values
                if known is not None and len(known):
                    count[known.field("place").to_numpy()] = known.field("count").to_numpy()
                begins, sizes = np.r_[0, ends[:-1]], np.diff(ends, prepend=0)
                logs, _, _ = _forward(model, signs[tokens], begins, sizes, keep=False)
                base = np.add.reduceat(np.log10((count + 1) / (all_tokens + all_words + 1))[tokens], begins)
                words = np.add.reduceat(np.log10((count + 1) / room[signs])[tokens], begins)
                columns = [batch["ids"][row].values, sizes, np.add.reduceat((count > 0)[tokens].astype(np.int64), begins), np.full(len(sizes), int(all_tokens)), base, words + logs / np.log(10)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    known = (
        listed.select("block", "place", "words")
        .join(counts.select("words", "count"), "words")
        .groupBy("block")
        .agg(F.collect_list(F.struct("place", "count")).alias("known"))
    )
    joined = encoded.select("block", "ids", "ends", "tokens", "signs").join(known, "block", "left").drop("block")
    return joined.mapInArrow(scored, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
