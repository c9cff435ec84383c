"""Find benchmark questions in documents, also with other numbers, names and units.

1. **Templates.** Numbers, names and units become typed placeholders. A name is
   a capitalised word, but for words such as "The" or "How" that often begin a
   sentence; a unit is a known one after a number.
2. **Windows.** Every five words of a template are hashed; the windows of all
   documents are joined to those of the benchmark. A window without any plain
   word keeps its values, so five numbers are found only as themselves. A shorter item is one window,
   which is looked for among all windows of its length.
3. **Slots.** Windows at the same distance from their item belong to one
   occurrence. There, one value of the item must stand for one value of the
   document: "3 apples and 3 pears" is found as "5 apples and 5 pears", not as
   "5 apples and 6 pears".

An item counts as contained when such occurrences hold ``share`` of its windows.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctuality.llm.tables import kept

NUMBER, NAME, UNIT = "\x01", "\x02", "\x03"
UNITS = (
    "mm|cm|m|km|in|inch|inches|ft|feet|foot|yards?|miles?|mg|g|kg|grams?|tons?|lbs?|pounds?|oz|ounces?|ml|l|lit(?:er|re)s?|gallons?"
    "|seconds?|minutes?|hours?|days?|weeks?|months?|years?|mph|kmh|percent|dollars?|euros?|cents?|degrees?|watts?|volts?|joules?"
)
#: Capitalised words that are no names.
NO_NAMES = (
    "A|About|After|All|Also|Although|An|And|Any|Are|As|At|Because|Before|Both|But|By|Can|Could|Did|Do|Does|During|Each|Every|Find|For|From|Given|Had|Has|Have"
    "|He|Her|Here|His|How|However|I|If|In|Is|It|Its|Let|Many|More|Most|My|No|Not|Now|Of|On|Once|One|Or|Our|She|Should|Since|So|Some|Such|Than|That|The|Their"
    "|Then|There|These|They|This|Those|To|Under|Until|Was|We|Were|What|When|Where|Which|While|Who|Whose|Why|Will|With|Would|You|Your"
)
#: What lies between words, but for a single blank.
GAPS = r" ?[\x00\x04-\x1F\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F][\x00\x04-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*| {2,}"


def _marked(text: Column) -> Column:
    """The words in lower case between single blanks; numbers, names and units carry their type's mark."""
    text = F.coalesce(text, F.lit(""))
    used = reduce(lambda a, b: a | b, [F.contains(text, F.lit(mark)) for mark in (NUMBER, NAME, UNIT)])
    steps = [
        (rf"([0-9]) ?({UNITS})(?![\p{{L}}0-9])", f"$1 {UNIT}$2"),
        (r"[0-9]+", f" {NUMBER}$0 "),
        (rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{NO_NAMES})(?!\p{{L}}))\p{{L}}+", f"{NAME}$0"),
        (GAPS, " "),
    ]
    clean = F.when(used, F.regexp_replace(text, "[\x01-\x03]", " ")).otherwise(text)
    return F.trim(F.lower(reduce(lambda t, step: F.regexp_replace(t, *map(F.lit, step)), steps, clean)))


def _windows(marked: DataFrame, words: int) -> DataFrame:
    """The columns but ``marked``, and ``place, values, window``: every ``words`` words, and the hash of their template."""
    # Each match takes one word and looks ahead for the window that starts there; the last words have none.
    ahead = rf"[^ ]++(?: [^ ]++){{{words - 1}}}"
    every = F.regexp_extract_all("marked", F.lit(rf"(?:(?=({ahead}))|)[^ ]++ ?"), F.lit(1))
    keys = [name for name in marked.columns if name != "marked"]
    found = marked.select(*keys, F.posexplode(every).alias("place", "values")).where(F.col("values") != "")
    return found.withColumn("window", _template(F.col("values")))


def _template(values: Column) -> Column:
    typed = values.rlike("[\x01-\x03].* [^\x01-\x03]|^[^\x01-\x03].*[\x01-\x03]")
    return F.xxhash64(F.coalesce(F.when(typed, F.regexp_replace(values, "([\x01-\x03])[^ ]+", "$1")), values))


def _also_replaced(pattern: Column, value: Column) -> Column:
    return F.array(value, F.regexp_replace(value, pattern, F.lit("$1")))


def _item_windows(marked: DataFrame, words: int) -> DataFrame:
    """``item_id, item_place, counted, item_values, window``: an item's windows, with each of its names also as a plain word.

    A word that begins a sentence in one text can stand in lower case in
    another. All readings of a window count as one, by ``counted``.
    """
    readings = F.array("values")
    for i in range(words):
        named = F.lit(rf"^((?:[^ ]+ ){{{i}}}){NAME}")
        both = F.transform(readings, partial(_also_replaced, named))
        readings = F.array_distinct(F.flatten(both))
    columns = ["item_id", F.col("place").alias("item_place"), F.col("window").alias("counted"), F.explode(readings).alias("item_values")]
    found = _windows(marked, words).select(*columns)
    return found.withColumn("window", _template(F.col("item_values")))


def contained_items(
    documents: DataFrame,
    benchmark: DataFrame,
    words: int = 5,
    share: float = 0.8,
    broadcast_rows: int = 2_000_000,
) -> DataFrame:
    """Benchmark items that documents contain.

    Returns ``doc_id, text_key, item_id, found, windows, same_values``: one row
    for each document row and item of which at least ``share`` of the windows
    was found; clean documents have no row. ``same_values`` tells a verbatim
    copy from one with other numbers, names or units. ``text_key`` tells apart
    rows that share a doc_id. Null and empty texts hold nothing. An item with
    fewer than ``words`` words is found wherever they stand in a row; if it has
    only numbers, names and units, then only with its own. Columns other than
    doc_id, item_id and text are not read.

    The benchmark's windows are sent to all executors if there are at most
    ``broadcast_rows``, else both sides are shuffled by window.
    """
    marked = benchmark.select("item_id", _marked(F.col("text")).alias("marked")).where("marked != ''").distinct()
    length = F.size(F.split("marked", " "))
    short = sorted(row[0] for row in marked.where(length < words).select(length).distinct().collect())
    items = reduce(DataFrame.unionByName, [_item_windows(marked.where(length == n), n) for n in short], _item_windows(marked, words))
    items = kept(items, "benchmark")
    sizes = items.groupBy("item_id").agg(F.countDistinct("counted").alias("windows"))
    text_key = F.xxhash64("text").alias("text_key")
    texts = documents.select("doc_id", text_key, _marked(F.col("text")).alias("marked"))
    texts = reduce(DataFrame.unionByName, [_windows(texts, n) for n in short], _windows(texts, words))
    hits = texts.join(F.broadcast(items) if items.count() <= broadcast_rows else items, "window")

    # The templates are equal, so both sides have their marks in the same places.
    both = F.arrays_zip(F.split("item_values", " ").alias("of"), F.split("values", " ").alias("now"))
    pairs = F.filter(both, lambda p: p["of"].rlike("^[\x01-\x03]"))
    occurrence = ["doc_id", "text_key", "item_id", (F.col("place") - F.col("item_place")).alias("distance")]
    found = (
        hits.withColumn("pairs", pairs)
        .groupBy(*occurrence)
        .agg(F.collect_set("counted").alias("found"), F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"))
        .where(F.size("pairs") == F.size(F.array_distinct(F.col("pairs.of"))))
        .withColumn("same", ~F.exists("pairs", lambda p: p["of"] != p["now"]))
    )
    return (
        found.groupBy("doc_id", "text_key", "item_id")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_set("found")))).alias("found"), F.bool_and("same").alias("same_values"))
        .join(sizes, "item_id")
        .where(F.col("found") >= share * F.col("windows"))
        .select("doc_id", "text_key", "item_id", "found", "windows", "same_values")
    )


def without_items(documents: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    leaks = kept(contained_items(documents, benchmark, **settings).select("doc_id", "text_key").distinct(), "leaks")
    leaked = leaks.select(F.struct("doc_id", "text_key").alias("__leak"))
    row = F.struct(documents["doc_id"].alias("doc_id"), F.xxhash64(documents["text"]).alias("text_key"))
    return documents.join(leaked, row == F.col("__leak"), "left_anti")
