"""Score toxicity after undoing disguises such as "1d10t", "i d i o t" or "idiiiot".

A disguised word is read as a noisy channel's output. Its characters make a
lattice: each can stand for itself or for the letters it resembles, and
separators and repeated letters can also stand for nothing. A Viterbi search
finds the reading that a character language model and the channel together find
likeliest. In a run of single letters, such as "a n  i d i o t", a separator can
also end a word; there, known words count by their frequency. Toxic terms are then counted in the text with its restored words.

Terms, language model and the curve that turns counts into a probability are
learned from labelled texts. A term is a word, or the beginning of words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property, lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.llm.logistic import fit_logistic_rows, probability
from punctuality.llm.tables import kept, passing, widened

#: Letters that a character can stand for, besides itself.
LOOKS_LIKE = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¡": "i", "*": "aeiou",
}
SEPARATORS = " .-_*~'`"
WORD = re.compile(r"[^\W\d_]+")
#: Single letters with separators between them; letters mixed with look-alikes; a letter three times or more.
DISGUISED = re.compile(
    r"(?P<spaced>(?<!\w)[\w@$!|+](?:[ .\-_*~'`]{1,2}[\w@$!|+](?!\w)){3,}+)"
    r"|(?<![^\s\"'(])[0-9@$!|+(€£]{0,2}(?:[^\W\d_]+[0-9@$!|+(€£*.\-_]{1,3}){1,20}[^\W\d_]+(?!\w)"
    r"|(?<!\w)[0-9@$!|]{1,2}[^\W\d_]+(?!\w)|(?<!\w)[^\W\d_]{3,}[0-9](?!\w)"
    r"|(?<!\w)[^\W\d_]*(?P<same>[^\W\d_])(?P=same){2}[^\W\d_]*(?!\w)"
)
#: Log probabilities of the channel: a look-alike, something inserted.
SWAPPED, INSERTED = math.log(0.2), math.log(0.1)
#: Log probability that a word of a run of single letters is none of the known ones.
UNKNOWN = math.log(0.05)
SHORTEST, LONGEST = 4, 40
#: Terms that a task counts before it hands their counts on.
COUNTED_AT_ONCE = 300_000
#: What the curve is fitted on, in the order in which a scorer gives it.
MEASURES = ["every", "any_term", "more_terms", "odds", "share"]


class CharacterModel:
    """Trigrams of letters within words; "^" stands before a word and "$" after it."""

    def __init__(self, words: Counter):
        self.pairs, self.triples = Counter(), Counter()
        for word, count in words.items():
            padded = f"^^{word}$"
            for i in range(2, len(padded)):
                self.pairs[padded[i - 2 : i]] += count
                self.triples[padded[i - 2 : i + 1]] += count
        self.words, self.total = words, sum(words.values())

    @cached_property
    def beginnings(self) -> set[str]:
        return {word[:k] for word in self.words for k in range(len(word) + 1)}

    def log(self, before: str, letter: str) -> float:
        return math.log((self.triples.get(before + letter, 0) + 0.05) / (self.pairs.get(before, 0) + 2.0))


def _readings(char: str) -> list[tuple[str, float]]:
    return ([(char, 0.0)] if char.isalpha() else []) + [(letter, SWAPPED) for letter in LOOKS_LIKE.get(char, "")]


def restore(disguised: str, model: CharacterModel) -> str:
    """The likeliest reading of a disguised word, by a Viterbi search over the last two letters."""
    best: dict[str, tuple[float, str]] = {"^^": (0.0, "")}
    for char in disguised:
        reached: dict[str, tuple[float, str]] = {}
        readings = _readings(char)
        for before, (score, text) in best.items():
            steps = [(before[1] + letter, score + cost + model.log(before, letter), text + letter) for letter, cost in readings]
            if char in SEPARATORS or not readings:
                steps.append((before, score + (0.0 if char == " " else INSERTED), text))
            elif before[1] == char:
                steps.append((before, score + INSERTED, text))
            for state, total, read in steps:
                if state not in reached or total > reached[state][0]:
                    reached[state] = (total, read)
        best = reached
    return max((score + model.log(before, "$"), text) for before, (score, text) in best.items())[1]


def restore_spaced(run: str, model: CharacterModel) -> str:
    """The likeliest words of a run of single letters, where each separator joins two letters or ends a word.

    The search goes over the last two letters and, while a known word begins
    like the present one, that beginning. Its time grows with the run's length.
    """

    def ended(state: tuple[str, str | None], by_letters: float, by_word: float) -> float:
        count = model.words.get(state[1], 0) if state[1] else 0
        spelled = by_letters + UNKNOWN + model.log(state[0], "$")
        return max(spelled, by_word + math.log(count / model.total)) if count else spelled

    # Scores with and without the letters of the present word, and all letters so far as a linked list.
    best: dict[tuple[str, str | None], tuple[float, float, tuple]] = {("^^", ""): (0.0, 0.0, ())}
    for char in run:
        reached: dict[tuple[str, str | None], tuple[float, float, tuple]] = {}
        readings = _readings(char)
        for state, (by_letters, by_word, text) in best.items():
            before, begun = state
            steps = []
            if char in SEPARATORS:
                steps.append((state, by_letters, by_word, text))
                if before != "^^":
                    score = ended(state, by_letters, by_word)
                    steps.append((("^^", ""), score, score, (text, " ")))
            else:
                for letter, cost in readings:
                    word = begun + letter if begun is not None and begun + letter in model.beginnings else None
                    steps.append(((before[1] + letter, word), by_letters + cost + model.log(before, letter), by_word + cost, (text, letter)))
                if not readings or before[1] == char:
                    steps.append((state, by_letters + INSERTED, by_word + INSERTED, text))
            for after, *scores, read in steps:
                if after not in reached or scores[0] > reached[after][0]:
                    reached[after] = (*scores, read)
        best = reached
    _, text = max(((ended(state, *scores), text) for state, (*scores, text) in best.items()), key=lambda found: found[0])
    letters = []
    while text:
        text, letter = text
        letters.append(letter)
    return "".join(reversed(letters))


class ToxicityModel(NamedTuple):
    terms: dict[str, float]
    words: Counter
    weights: tuple[float, ...]


class _Scorer:
    """Counts terms in texts. A term that ends with "*" begins a word; others are whole words."""

    def __init__(self, terms: dict[str, float], words: Counter):
        model = CharacterModel(words)
        self.restored = lambda disguised, spaced: (restore_spaced if spaced else restore)(disguised, model)
        self.remembered = lru_cache(100_000)(self.restored)
        self.terms = ahocorasick.Automaton()
        for term, weight in terms.items():
            self.terms.add_word(term.rstrip("*"), (len(term.rstrip("*")), term.endswith("*"), weight))
        self.terms.make_automaton() if terms else None

    def plain(self, text: str) -> str:
        """The text in lower case, and after it the words restored from disguises."""
        text = text.lower()
        found = {(m[0], m["spaced"] is not None) for m in DISGUISED.finditer(text) if len(m[0]) >= SHORTEST}
        read = [(self.remembered if len(part) <= 2 * LONGEST else self.restored)(part, spaced) for part, spaced in sorted(found)]
        return "\n".join([text, *read])

    def measures(self, text: str) -> tuple[float, ...]:
        text, words, total = self.plain(text), 0, 0.0
        if len(self.terms):
            for last, (length, begins, weight) in self.terms.iter(text):
                first = last - length
                if (first < 0 or not text[first].isalpha()) and (begins or last + 1 == len(text) or not text[last + 1].isalpha()):
                    words, total = words + 1, total + weight
        share = 100 * words / (len(text) / 6 + 20)
        return 1.0, float(words > 0), float(words > 1), math.log1p(total), math.log1p(share)


@lru_cache(100_000)
def _terms_of(word: str) -> tuple[str, ...]:
    """The word, if it is long enough, and its beginnings."""
    return (word,) * (len(word) >= SHORTEST) + tuple(word[:k] + "*" for k in (5, 6, 7, 8) if len(word) > k)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per term: its uses as a word, the texts with it and the toxic ones of these. The empty term is in all texts."""

    def counts() -> pa.RecordBatch:
        terms = list(seen | uses)
        return pa.RecordBatch.from_pydict({"term": terms} | {k: [c[t] for t in terms] for k, c in (("uses", uses), ("seen", seen), ("toxic", toxic))})

    uses, seen, toxic = Counter(), Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"].to_pylist(), strict=True):
            words = WORD.findall((text.as_py() or "").lower())
            uses.update(words)
            terms = {""}.union(*map(_terms_of, set(words)))
            seen.update(terms)
            toxic.update(terms if label else ())
            if len(seen) > COUNTED_AT_ONCE:
                yield counts()
                uses, seen, toxic = Counter(), Counter(), Counter()
    yield counts()


def _terms(counts: DataFrame, least: int, sure: float) -> tuple[dict[str, float], Counter]:
    """Words and beginnings of words that mark toxic texts, with their log odds, and how often the words are used.

    A term needs ``least`` texts, and the lower bound of its share of toxic
    texts must be above ``sure``.
    """
    n, bad = counts.where("term = ''").agg(F.coalesce(F.sum("seen"), F.lit(0)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    # Short words are used, but are no terms: no text counts for them.
    count = F.greatest("seen", F.lit(1))
    rate = F.col("toxic") / count
    bound = rate - 1.3 * F.sqrt(rate * (1 - rate) / count + 0.25 / (count * count))
    rows = counts.where((F.col("term") != "") & (F.col("seen") >= least) & (bound > sure)).collect()
    found = {r.term: math.log((r.toxic + 0.5) / (r.seen - r.toxic + 0.5)) - math.log((bad + 0.5) / (n - bad + 0.5)) for r in rows}
    # A longer beginning, or a word, says nothing beside a beginning that it has.
    begins = {t[:-1] for t in found if t.endswith("*")}
    found = {t: w for t, w in found.items() if not any(t.rstrip("*")[:k] in begins for k in range(5, len(t.rstrip("*")) + (t[-1] != "*")))}
    return found, Counter({r.term: r.uses for r in rows if r.term in found and r.uses and len(r.term) <= LONGEST})


def _fitted(labelled: DataFrame, least: int, sure: float) -> ToxicityModel:
    counts = labelled.mapInArrow(_counted, "term string, uses long, seen long, toxic long")
    counts = kept(counts.groupBy("term").agg(*[F.sum(c).alias(c) for c in ("uses", "seen", "toxic")]), "toxicity-terms")
    terms, used = _terms(counts, least, sure)
    # The commonest words, and all terms, which may be rarer.
    common = counts.where((F.col("uses") > 0) & (F.length("term") <= LONGEST)).orderBy(F.desc("uses"), "term").limit(50_000)
    words = Counter({r.term: r.uses for r in common.select("term", "uses").collect()}) | used

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(terms, words)
        for batch in batches:
            x = np.array([scorer.measures(text.as_py() or "") for text in batch["text"]]).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([*map(pa.array, x.T), batch["label"].cast(pa.int32())], [*MEASURES, "label"])

    rows = labelled.mapInArrow(measured, ", ".join(f"{m} double" for m in MEASURES) + ", label int")
    weights = fit_logistic_rows(kept(rows, "toxicity-measures"), MEASURES, "label", ridge=0.5)
    return ToxicityModel(terms, words, tuple(weights.tolist()))


def fit_toxicity(labelled: DataFrame | list[tuple[str, int]], least: int = 6, sure: float = 0.6) -> ToxicityModel:
    """Fit on all texts with their labels, 1 for toxic; ``least`` and ``sure`` say when a word becomes a term.

    ``labelled`` has the columns ``text`` and ``label``, or is a list of such
    rows. Terms are counted, and the curve is fitted, where the rows are; only
    the model itself comes to the driver. Null counts as an empty text.
    """
    if isinstance(labelled, list):
        labelled = SparkSession.active().createDataFrame(labelled, "text string, label int")
    with passing(labelled.sparkSession):
        return _fitted(kept(labelled.select("text", "label"), "labelled-texts"), least, sure)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents with ``toxicity``: how likely each whole text is toxic, from 0 to 1.

    Null counts as empty; an empty text gets a score like any other. A column
    of that name is replaced, all others are returned as they are.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, weights = _Scorer(model.terms, model.words), np.array(model.weights)
        for batch in batches:
            x = np.array([scorer.measures(text.as_py() or "") for text in batch["text"]]).reshape(-1, 5)
            score = pa.array(probability(x, weights))
            yield pa.RecordBatch.from_arrays([*batch.columns, score], [*batch.schema.names, "toxicity"])

    others = documents.drop("toxicity")
    return others.mapInArrow(scored, widened(others, "toxicity double"))
