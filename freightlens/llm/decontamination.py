"""Finding benchmark passages in documents, also when their numbers and names were changed.

Numbers, the units after them, and names (capitalised words inside a sentence) become typed
placeholders, so a question and its re-parameterised copy have the same template. Every run
of eight template words of a document is looked up among those of the benchmark. For each
document and item, the values behind the placeholders must then agree: one value of the
item always stands for the same value in the document, or in one occurrence of the item there, as
a worksheet can hold several versions of one question.

Capitals and units can't be told in a text that is all upper or lower case, so runs of the plain
lower-cased words are looked up too. These find copied passages in any case.

A document contains an item when at least half of the item's windows are found, either as
templates with consistent values or as plain words. Templates with fewer than four literal words are not looked up, as they
would match by chance; their plain words are. An item shorter than one window is looked up whole,
by its plain words; one of fewer than three words is too common a phrase to tell a copy by and
is never found. Null and empty texts contain nothing and are contained nowhere. Without documents or
without items nothing is found.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.session import written
from freightlens.sources.tables import read_table

WINDOW = 8
LEAST_LITERALS = 4
SHORTEST_ITEM = 3
LEAST_COVERAGE = 0.5

# Benchmark windows broadcast at a time; a larger benchmark is searched in several blocks.
BLOCK_WINDOWS = 1_000_000

UNITS = (
    "km m cm mm mi miles mile yards yard feet foot ft inches inch kg g mg lb lbs pounds pound ounces ounce oz tons ton "
    "l ml liters litres liter litre gallons gallon hours hour h hrs minutes minute min seconds second s days day weeks "
    "week months month years year dollars dollar cents cent euros euro percent degrees degree watts volts kwh mph kmh"
)

_NAME, _NUMBER, _UNIT = "\x01", "\x02", "\x03"
_MARKS = "\x01-\x03"


def _marked(text) -> F.Column:
    """Lower-case words with a mark before each name, number and unit, separated by anything else."""
    text = F.regexp_replace(text, r"[\s\p{Z}]+", " ")
    text = F.regexp_replace(text, r"(?<=\p{N})[.,](?=\p{N})", "")
    text = F.regexp_replace(text, r"(?<=[\p{L}\p{N},] )\p{Lu}\p{L}*", f"{_NAME}$0")
    text = F.regexp_replace(text, r"(?<!\p{L})\p{N}+", f"{_NUMBER}$0 ")
    text = F.regexp_replace(text, rf"({_NUMBER}\p{{N}}+ +)({UNITS.replace(' ', '|')})\b", f"$1{_UNIT}$2")
    return F.lower(F.regexp_replace(text, rf"^[^\p{{L}}\p{{N}}{_MARKS}]+|[^\p{{L}}\p{{N}}]+$", ""))


def _words(marked) -> F.Column:
    return F.split(marked, rf"[^\p{{L}}\p{{N}}{_MARKS}]+", -1)


def _is_slot(word) -> F.Column:
    return word < "\x04"


def _template(words: str) -> F.Column:
    """A hash of each word, with only the kind of a name, number or unit."""
    return F.transform(words, lambda w: F.xxhash64(F.when(_is_slot(w), F.substring(w, 1, 1)).otherwise(w)))


def _plain(words: str) -> F.Column:
    """A hash of each word as it stands in the text."""
    return F.transform(words, lambda w: F.xxhash64(F.when(_is_slot(w), F.substr(w, F.lit(2))).otherwise(w)))


def _places(count) -> F.Column:
    """The numbers from 1 to ``count``."""
    return F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))


def _windows(hashes: str, length: int = WINDOW, starts: F.Column | None = None) -> F.Column:
    """Where each run of ``length`` word hashes in a column begins, and its hash; none for shorter texts."""
    starts = _places(F.size(hashes) - length + 1) if starts is None else starts
    return F.transform(starts, lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice(hashes, i, length)).alias("window")))


def _starts_around_slots(words: str) -> F.Column:
    """Where windows begin that hold a name, number or unit; in all others plain words and template are the same."""
    last = F.size(words) - WINDOW + 1
    slots = F.filter(_places(F.size(words)), lambda i: _is_slot(F.get(words, i - 1)))
    around = F.transform(slots, lambda i: F.sequence(F.greatest(i - WINDOW + 1, F.lit(1)), F.greatest(i, F.lit(1))))
    return F.filter(F.array_distinct(F.flatten(around)), lambda i: i <= last)


def benchmark_windows(items: DataFrame, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Each window of each item that is looked up, as a template and as ``plain`` words.

    Columns: ``item``, ``plain``, ``at``, ``window``, its ``words``, and ``n_windows`` of the item and kind.
    """
    marked = items.select(F.col(id_column).alias("item"), _words(_marked(F.col(text_column))).alias("words"))
    split = marked.select("item", "words", _template("words").alias("template"), _plain("words").alias("plain_words"))
    kinds = [
        split.select("item", F.lit(plain).alias("plain"), "words", F.inline(_windows(column)))
        for plain, column in ((False, "template"), (True, "plain_words"))
    ]
    whole = split.where(F.size("words").between(SHORTEST_ITEM, WINDOW - 1)).select(
        "item", F.lit(True).alias("plain"), "words", F.lit(1).alias("at"), F.xxhash64("plain_words").alias("window")
    )
    words = reduce(DataFrame.unionByName, [*kinds, whole]).withColumn("words", F.slice("words", F.col("at"), WINDOW))
    literal = words.where(F.col("plain") | (F.size(F.filter("words", lambda w: ~_is_slot(w))) >= LEAST_LITERALS))
    return literal.withColumn("n_windows", F.count("*").over(Window.partitionBy("item", "plain")))


def _search(docs: DataFrame, windows: DataFrame, short: list[int]) -> DataFrame:
    """Windows of ``docs`` (``id``, ``key``, ``marked``) found among ``windows``, with the values behind placeholders.

    ``short`` has the lengths of items below one window. The document's words are only cut out for windows that were found.
    """
    split = docs.withColumn("split", _words(F.col("marked")))
    hashed = split.select(
        "id",
        "key",
        "marked",
        _template("split").alias("template"),
        _plain("split").alias("plain_words"),
        _starts_around_slots("split").alias("around_slots"),
    )
    plain = _windows("plain_words", starts=F.col("around_slots"))
    runs = F.concat(_windows("template"), plain, *(_windows("plain_words", length) for length in short))
    looked_up = hashed.select("id", "key", "marked", F.inline(runs).alias("from", "window"))
    found = looked_up.join(F.broadcast(windows), "window")
    slots = ~F.col("plain") & (F.size(F.filter("words", _is_slot)) > 0)
    theirs = F.when(slots, F.slice(_words(F.col("marked")), F.col("from"), WINDOW))
    return found.select("id", "key", "item", "plain", "n_windows", "from", "at", "words", theirs.alias("theirs"))


def _occurrences() -> F.Column:
    """The occurrences of an item that a found window counts for; null stands for the whole document.

    Occurrences begin at least an item's length apart. Stretches of that length, laid out twice
    with half a length between, hold one each, also when longer names shift its later words.
    """
    begin, length = F.col("from") - F.col("at"), F.col("n_windows") + WINDOW - 1
    even, odd = F.floor(begin / length) * 2, F.floor(begin / length + 0.5) * 2 + 1
    whole = F.lit(None).cast("long")
    return F.when(F.col("plain"), F.array(whole)).otherwise(F.array(whole, even, odd))


def find_passages(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document and benchmark item it contains.

    Columns: the document's id, ``row_key`` (a hash of id and text), ``item_id``,
    ``coverage`` (share of the item's windows found) and ``changed`` (whether values differ).
    """
    windows = written(benchmark_windows(items), "benchmark-windows")
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    lengths = windows.select(F.size("words").alias("n")).where(F.col("n") < WINDOW).distinct()
    short = sorted(row["n"] for row in lengths.collect())
    texts = docs.select(
        F.col(id_column).alias("id"),
        F.xxhash64(id_column, text_column).alias("key"),
        _marked(F.col(text_column)).alias("marked"),
    )
    block = F.pmod(F.xxhash64("item"), F.lit(blocks))
    found = reduce(DataFrame.unionByName, [_search(texts, windows.where(block == b), short) for b in range(blocks)])
    hits = written(found, "benchmark-hits").withColumn("occurrence", F.explode(_occurrences()))
    pair = ["id", "key", "item", "plain", "occurrence"]
    values = (
        hits.where("theirs is not null")
        .select(*pair, "at", F.explode(F.arrays_zip("words", "theirs")).alias("slot"))
        .where(_is_slot(F.col("slot.words")))
        .groupBy(*pair, "slot.words", "slot.theirs")
        .agg(F.count("*").alias("n"))
        .groupBy(*pair, "words")
        .agg(F.max("n").alias("agreeing"), F.sum("n").alias("seen"), F.max(F.col("words") != F.col("theirs")).alias("changed"))
        .groupBy(*pair)
        .agg((F.sum("agreeing") / F.sum("seen")).alias("agreement"), F.max("changed").alias("changed"))
    )
    counted = hits.groupBy(*pair, "n_windows").agg(F.countDistinct("at").alias("found"))
    same = reduce(lambda a, b: a & b, [counted[c].eqNullSafe(values[c]) for c in pair])
    agreement, changed = F.coalesce("agreement", F.lit(1.0)), F.coalesce("changed", F.lit(False))
    coverage = F.col("found") / F.col("n_windows")
    best = F.max(F.struct((coverage * agreement).alias("score"), (~changed).alias("same"), coverage.alias("coverage")))
    return (
        counted.join(values, same, "left")
        .groupBy(counted["id"].alias(id_column), counted["key"].alias("row_key"), counted["item"].alias("item_id"))
        .agg(best.alias("best"))
        .where(F.col("best.score") >= LEAST_COVERAGE)
        .select(id_column, "row_key", "item_id", "best.coverage", (~F.col("best.same")).alias("changed"))
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with all their columns."""
    flagged = written(find_passages(docs, items, id_column, text_column).select("row_key").distinct(), "contaminated")
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(id_column, text_column).alias("key"))
    return rows.join(flagged, F.col("key") == F.col("row_key"), "left_anti").select("doc.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    docs = read_table(spark, data_dir, "documents")
    return find_passages(docs, read_table(spark, data_dir, "benchmark")).drop("row_key")
