"""Judge urls by a list of hosts and paths, without joining them to it.

The list is held as a cascade of Bloom filters. The first filter has all listed
keys. Of the keys that occur in the urls, it also lets some unlisted ones pass;
the second filter has exactly those. The listed keys that the second one takes
for unlisted are in the third, and so on until nobody is mistaken. As every key
that any url can ask for was tried, the answers are exact, while a task holds
only a few bytes for each listed key.

A rule has a host and the beginning of a path. It fits a url of that host or a
subdomain whose path begins so, and the longest fitting rule decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctuality.llm.tables import kept, widened
from punctuality.llm.words import mixed

KEY = "first long, second long"
#: Share of keys that a filter after the first one lets pass by mistake.
MISTAKEN = 1 / 16
#: Listed keys that one cascade holds at most, about 15 MB. A longer list is dealt over several, used one after another.
KEYS_AT_ONCE = 4_000_000


class Level(NamedTuple):
    """A Bloom filter; ``number`` gives it other places than its neighbours have."""

    words: np.ndarray
    hashes: int
    number: int

    def has(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for place in places(keys, 64 * len(self.words), self.hashes, self.number):
            found &= (self.words[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
        return found


class Cascade(NamedTuple):
    levels: tuple[Level, ...]

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key is listed; exact for the keys that the cascade was built over."""
        listed, open_ = np.zeros(len(keys), bool), np.arange(len(keys))
        for level in self.levels:
            open_ = open_[level.has(keys[open_])]
            listed[open_] = level.number % 2 == 0
        return listed


def places(keys: np.ndarray, bits: int, hashes: int, number: int) -> Iterator[np.ndarray]:
    """The bits that stand for each key in the filter of that number."""
    first = mixed(keys[:, 0] + np.uint64(2 * number + 1))
    second = mixed(keys[:, 1] + np.uint64(2 * number + 2)) | np.uint64(1)
    for k in range(hashes):
        yield (first + np.uint64(k) * second) % np.uint64(bits)


def digests(keys: list[str]) -> np.ndarray:
    """128-bit hashes of keys, as two columns."""
    return np.frombuffer(b"".join(xxhash.xxh3_128_digest(key) for key in keys), np.uint64).reshape(-1, 2)


def _key_batch(keys: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(column).view(np.int64)) for column in keys.T], ["first", "second"])


def _key_array(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch[c].to_numpy(zero_copy_only=False).view(np.uint64) for c in ("first", "second")])


def _filter(keys: DataFrame, n: int, mistaken: float, number: int) -> Level:
    """A Bloom filter of ``n`` keys, whose words are put together by Spark."""
    hashes = max(1, round(-math.log2(mistaken)))
    size = math.ceil(n * hashes * 1.4427 / 64) + 1

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.concatenate(list(places(_key_array(batch), 64 * size, hashes, number)))
            word, at = np.unique(place >> np.uint64(6), return_inverse=True)
            bits = np.zeros(len(word), np.uint64)
            np.bitwise_or.at(bits, at, np.uint64(1) << (place & np.uint64(63)))
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(bits.view(np.int64))], ["word", "bits"])

    found = keys.mapInArrow(set_bits, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(size, np.int64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy()
    return Level(words.view(np.uint64), hashes, number)


def build_cascade(listed: DataFrame, asked: DataFrame, n_asked: int, mistaken: float = MISTAKEN) -> Cascade:
    """The cascade that tells the ``listed`` keys from all others that are ``asked`` for.

    Both tables have the columns ``first`` and ``second`` of a key's hash.
    ``n_asked`` is about the number of keys asked for. The more there are, the
    finer is the first filter, so that the second stays as small as the list.
    """
    inside, outside, levels = kept(listed.distinct(), "listed-keys"), asked, []
    while n := inside.count():
        share = mistaken if levels else mistaken * min(1.0, n / max(n_asked, 1))
        level = _filter(inside, n, share, len(levels))

        def passing(batches: Iterator[pa.RecordBatch], level: Level = level) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = _key_array(batch)
                yield _key_batch(np.unique(keys[level.has(keys)], axis=0))

        levels.append(level)
        inside, outside = kept(outside.mapInArrow(passing, KEY).subtract(inside), "mistaken-keys"), inside
    return Cascade(tuple(levels))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path of a url; both empty without "://"."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return lower_ascii(host), path


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def fitting_keys(host: str, path: str, shapes: list[tuple[int, int]]) -> list[str]:
    """The rules that would fit a url, longest first; of equally long ones, that with the longer host.

    ``shapes`` has the numbers of host labels and path characters that rules have.
    """
    labels = host.split(".")
    found = [(".".join(labels[-n:]), path[:length]) for n, length in shapes if n <= len(labels) and length <= len(path)]
    return [own + begin for own, begin in sorted(found, key=lambda rule: (-len(rule[0]) - len(rule[1]), -len(rule[0])))]


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", keys_at_once: int = KEYS_AT_ONCE) -> DataFrame:
    """The pages with ``host, path, rule, verdict`` of their ``url``.

    ``rules`` has ``host, path, verdict``, the verdict being allow or block; of
    a rule with both, block counts. ``rule`` is the deciding rule's host and path in one,
    or null where no rule fits; the verdict then is ``default``. A null url, or
    one without "://", has an empty host and path. Repeated rows are judged
    alike and all returned; columns with the new names are replaced.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    urls = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    rules = rules.select(lower_ascii(F.coalesce("host", F.lit(""))).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    shape = F.struct((F.length("host") - F.length(F.replace("host", F.lit("."))) + 1).alias("labels"), F.length("path").alias("length"))
    # Distinct pairs of two small numbers, however long the list is.
    shapes = [tuple(row[0]) for row in rules.select(shape).distinct().collect()]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _key_batch(digests([h + p for h, p in zip(batch["host"].to_pylist(), batch["path"].to_pylist(), strict=True)]))

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = set(zip(batch["host"].to_pylist(), batch["path"].to_pylist(), strict=True))
            yield _key_batch(digests(list({key for pair in pairs for key in fitting_keys(*pair, shapes)})))

    listed = kept(rules.select("host", "path").distinct().mapInArrow(hashed, KEY), "rules")
    blocked = kept(rules.where("verdict = 'block'").select("host", "path").distinct().mapInArrow(hashed, KEY), "blocked")
    n_urls, parts = pages.count(), max(1, math.ceil(listed.count() / keys_at_once))
    wanted = urls.select("host", "path").mapInArrow(asked, KEY)
    found = urls.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    for part in range(parts):
        own = F.pmod("second", F.lit(parts)) == part
        cascade = build_cascade(listed.where(own), wanted.where(own), n_urls)
        blocks = build_cascade(blocked.where(own), listed.where(own), n_urls)
        found = _judged(found if part == 0 else kept(found, "judged-urls"), cascade, blocks, shapes, (parts, part))
    return found


def _judged(urls: DataFrame, listed: Cascade, blocked: Cascade, shapes: list[tuple[int, int]], share: tuple[int, int]) -> DataFrame:
    """The urls with the longest fitting rule of this part of the list, unless they have a better one already."""
    parts, part = share

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, paths, rules, verdicts = (batch[c].to_pylist() for c in ("host", "path", "rule", "verdict"))
            own = [fitting_keys(host, path, shapes) for host, path in zip(hosts, paths, strict=True)]
            hashes = digests([key for keys in own for key in keys])
            fits = listed.has(hashes) & (hashes[:, 1].view(np.int64) % parts == part)
            blocks, at = blocked.has(hashes), 0
            for row, keys in enumerate(own):
                hit = next((i for i in range(len(keys)) if fits[at + i]), None)
                if hit is not None and (rules[row] is None or keys.index(rules[row]) > hit):
                    rules[row], verdicts[row] = keys[hit], "block" if blocks[at + hit] else "allow"
                at += len(keys)
            columns = {"rule": pa.array(rules, pa.string()), "verdict": pa.array(verdicts, pa.string())}
            names = batch.schema.names
            yield pa.RecordBatch.from_arrays([columns.get(name, batch[name]) for name in names], names)

    return urls.mapInArrow(judged, widened(urls.drop("rule", "verdict"), "rule string, verdict string"))
