"""Near-duplicate texts by Order MinHash and banded alignment.

A text's runs of five words (lower-cased) are labelled with how often they occurred before.
Each of several hash functions samples the three labelled runs with the smallest hashes and
keeps them in text order; texts with equal samples under two hash functions are candidates.
Samples agree only when the same passages stand in the same order, so they follow edit
similarity. Candidates are verified by aligning their runs in order within a band; texts are
near-duplicates when aligned runs make up 0.8 or more of all their distinct runs.

Copies are settled first, so only distinct texts are compared. Within a group of equal
samples each text is first compared with a few leaders: the one whose samples are shared most,
which is the likely original, and six picked by hash, which groups that overlap share. Verified
links are joined into classes. Texts of different classes are then paired by what sets them apart
from their group's first leader: a text that is no near-duplicate of the leader has so many such
differences that its own near-duplicates must share some of them. Only texts that share one of
enough differences are compared, which misses no link between two classes and passes over the
many texts that merely stem from the same original. No group is held in one task, however large it is.

Null and empty texts are copies of each other. Texts of fewer than five words count as one
run, so only equal ones match. A null id comes last when a class picks the row that stays.
An empty input gives an empty result.
"""

from __future__ import annotations

import hashlib
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.llm.components import component_labels
from freightlens.session import written
from freightlens.sources.tables import read_table

RUN = 5
SIMILARITY = 0.8
HASHES = 16
PICKED = 3
EQUAL_SAMPLES = 2
HASH_LEADERS = 6
GROUP = ["hash", "sample"]

# Near-duplicates differ in at most this share of the distinct runs of both.
DIFFERENCE = (1 - SIMILARITY) / (1 + SIMILARITY)
COUNTERS = 2**18

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SCALES = np.random.default_rng(5).integers(1, 2**63, (HASHES, 1)).astype(np.uint64) * np.uint64(2) + np.uint64(1)

_SKETCH = "words binary, digest binary, samples array<long>"
_DIFFERENCES = "runs int, leader_runs int, added array<long>, lacking array<long>"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def labelled_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the text's runs of words, labelled by occurrence, and which are first occurrences.

    In text order. Of a run that repeats, only the 1st, 2nd, 4th, 8th ... occurrence are kept, so
    a line repeated many times doesn't crowd out the rest of the text.
    """
    count = max(len(words) - RUN + 1, min(len(words), 1))
    runs = np.zeros(count, np.uint64)
    for k in range(min(RUN, len(words))):
        runs = _mixed(runs + words[k : k + count].astype(np.uint64) + np.uint64(1))
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if count else order
    earlier = np.empty(count, np.int64)
    earlier[order] = np.arange(count) - np.repeat(starts, np.diff(np.r_[starts, count]))
    kept = (earlier & (earlier + 1)) == 0
    return _mixed(runs[kept] + earlier[kept].astype(np.uint64)), earlier[kept] == 0


def sketch(text: str | None) -> tuple[bytes, bytes, list[int]]:
    """The text's words as 32-bit hashes, a digest of the words, and its samples."""
    split = (text or "").lower().encode("utf-8", "replace").split()
    words = np.fromiter(map(crc32, split), np.uint32, len(split))
    runs, _ = labelled_runs(words)
    if len(runs) == 0:
        return b"", b"", []
    hashes = _mixed(runs * _SCALES)
    picked = np.argpartition(hashes, PICKED - 1)[:, :PICKED] if len(runs) > PICKED else np.argsort(hashes)
    samples = np.zeros(HASHES, np.uint64)
    for run in runs[np.sort(picked)].T:
        samples = _mixed(samples + run)
    return words.tobytes(), hashlib.md5(b" ".join(split)).digest(), samples.view(np.int64).tolist()


def _longest_in_order(places: np.ndarray) -> int:
    """Length of the longest rising subsequence."""
    if (places[1:] > places[:-1]).all():
        return len(places)
    from bisect import bisect_left

    ends: list[int] = []
    for place in places.tolist():
        at = bisect_left(ends, place)
        ends[at : at + 1] = [place]
    return len(ends)


def _distinct_runs(words: bytes) -> np.ndarray:
    runs, first = labelled_runs(np.frombuffer(words, np.uint32))
    return runs[first]


def aligned_similarity(a: bytes, b: bytes) -> float:
    """Share of the distinct runs of both texts that align in order; 0.0 once it must be below ``SIMILARITY``."""
    a, b = _distinct_runs(a), _distinct_runs(b)
    total = len(a) + len(b)
    needed = SIMILARITY / (1 + SIMILARITY) * total
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    # Further off the diagonal, too many runs would be left without a partner.
    band = np.abs(in_a - in_b) <= total - 2 * needed + 1
    in_a, in_b = in_a[band], in_b[band]
    if len(in_a) < needed - 1e-9:
        return 0.0
    aligned = _longest_in_order(in_b[np.argsort(in_a)])
    return aligned / (total - aligned)


def differences(words: bytes, leader: bytes) -> tuple[int, int, list[int], list[int]]:
    """Number of the text's distinct runs, of its leader's, the runs that the leader lacks, and those that only it has."""
    own, led = _distinct_runs(words), _distinct_runs(leader)
    added, lacking = np.setdiff1d(own, led, assume_unique=True), np.setdiff1d(led, own, assume_unique=True)
    return len(own), len(led), added.view(np.int64).tolist(), lacking.view(np.int64).tolist()


class _RarestFirst:
    """Picks the differences by which a text finds its near-duplicates, given how many texts share each, roughly.

    Near-duplicates share one of those picked. Where a text is so close to its leader that they may
    share none, the end of the differences counts as one more, written as 0.
    """

    def __init__(self, shared: np.ndarray):
        self.shared = shared

    def __call__(self, runs: int, leader_runs: int, added: list[int], lacking: list[int]) -> list[int]:
        differ = np.array(added + lacking, np.int64)
        order = np.lexsort((differ, self.shared[differ % len(self.shared)]))
        first = differ[order[: int(DIFFERENCE * (1 + 1 / SIMILARITY) * runs + 1e-6) + 1]].tolist()
        return first + [0] * (len(differ) <= DIFFERENCE * (runs + leader_runs) + 1e-6)


def _times_shared(compared: DataFrame) -> np.ndarray:
    """How many texts have each difference, summed over the differences that fall in one of ``COUNTERS`` counters."""
    differ = compared.select(F.explode(F.concat("added", "lacking")).alias("run"))
    counts = differ.groupBy(F.pmod("run", F.lit(COUNTERS)).alias("counter")).agg(F.count("*").alias("n")).toPandas()
    shared = np.zeros(COUNTERS, np.int64)
    shared[counts["counter"].to_numpy(np.int64)] = counts["n"]
    return shared


def _sample_groups(samples: DataFrame) -> DataFrame:
    """``row``, ``hash`` and ``sample`` of each sample that several rows share, with the group's ``leaders``."""
    exploded = samples.select("row", F.posexplode("samples").alias("hash", "sample"))
    shared = exploded.groupBy(*GROUP).agg(F.count("*").alias("size")).where("size > 1")
    members = written(exploded.join(shared, GROUP), "sample-groups")
    weights = members.groupBy("row").agg(F.sum("size").alias("weight"))
    by_hash = [F.min(F.struct(F.xxhash64("row", F.lit(i)), "row"))["row"] for i in range(HASH_LEADERS)]
    leaders = (
        members.join(weights, "row")
        .groupBy(*GROUP)
        .agg(F.array(F.max(F.struct("weight", -F.col("row"), "row"))["row"], *by_hash).alias("leaders"))
    )
    return written(members.join(leaders, GROUP).select("row", "leaders").distinct(), "leaders")


def _with_equal_samples(pairs: DataFrame, samples: DataFrame) -> DataFrame:
    """The pairs that share enough samples."""
    of_a = samples.select(F.col("row").alias("a"), F.col("samples").alias("samples_a"))
    of_b = samples.select(F.col("row").alias("b"), F.col("samples").alias("samples_b"))
    equal = F.size(F.filter(F.zip_with("samples_a", "samples_b", lambda x, y: x == y), lambda same: same))
    return pairs.join(of_a, "a").join(of_b, "b").where(equal >= EQUAL_SAMPLES).select("a", "b")


def _pairs_with_leaders(members: DataFrame, samples: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of rows to verify: each member of a group with the group's leaders."""
    pairs = (
        members.select("row", F.explode("leaders").alias("leader"))
        .where("row != leader")
        .select(F.least("row", "leader").alias("a"), F.greatest("row", "leader").alias("b"))
        .distinct()
    )
    return _with_equal_samples(pairs, samples)


def _pairs_between_classes(members: DataFrame, samples: DataFrame, words: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of rows in different classes that share enough samples and may be near-duplicates.

    Rows that share a sample share its first leader. One row of a pair is always outside the
    leader's class, so only those rows look for partners.
    """
    led = members.select("row", F.col("leaders")[0].alias("leader")).distinct()
    of_leader = labels.select(F.col("node").alias("leader"), F.col("label").alias("leading"))
    labelled = (
        led.join(labels.withColumnRenamed("node", "row"), "row", "left")
        .join(of_leader, "leader", "left")
        .select("leader", "row", F.coalesce("label", "row").alias("label"), F.coalesce("leading", "leader").alias("leading"))
        .withColumn("outside", F.col("label") != F.col("leading"))
    )
    labelled = written(labelled, "led-texts")
    open_leaders = labelled.where("outside").select("leader").distinct()
    compare = F.udf(differences, _DIFFERENCES, useArrow=False)
    compared = written(
        labelled.join(open_leaders, "leader", "left_semi")
        .join(words, "row")
        .join(words.select(F.col("row").alias("leader"), F.col("words").alias("leader_words")), "leader")
        .select("leader", "row", "label", "outside", compare("words", "leader_words").alias("d"))
        .select("leader", "row", "label", "outside", "d.*"),
        "differences",
    )
    pick = F.udf(_RarestFirst(_times_shared(compared)).__call__, "array<long>", useArrow=False)
    marks = written(
        compared.select(
            *("leader", "row", "label", "outside", "runs"),
            (F.size("added") + F.size("lacking")).alias("differ"),
            F.posexplode(pick("runs", "leader_runs", "added", "lacking")).alias("place", "run"),
        ),
        "rarest-differences",
    )
    others = marks.select("leader", "run", *(F.col(c).alias(f"other_{c}") for c in marks.columns if c not in ("leader", "run")))
    # Were the first common difference any later, too few would be left for near-duplicates to share.
    allowed = DIFFERENCE * (F.col("runs") + F.col("other_runs")) + 1e-6
    apart = F.col("differ") - F.col("other_differ")
    pairs = (
        marks.where("outside")
        .join(others, ["leader", "run"])
        .where("label != other_label and (not other_outside or row < other_row)")
        .where((2 * F.col("place") <= allowed + apart) & (2 * F.col("other_place") <= allowed - apart))
        .select(F.least("row", "other_row").alias("a"), F.greatest("row", "other_row").alias("b"))
        .distinct()
    )
    return _with_equal_samples(pairs, samples)


def _verified(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """The pairs whose texts are near-duplicates."""
    similarity = F.udf(aligned_similarity, "double", useArrow=False)
    return (
        pairs.join(words.select(F.col("row").alias("a"), F.col("words").alias("words_a")), "a")
        .join(words.select(F.col("row").alias("b"), F.col("words").alias("words_b")), "b")
        .where(similarity("words_a", "words_b") >= SIMILARITY)
        .select("a", "b")
    )


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id, its ``class_id``, whether it ``stays``, and its ``row_key``.

    The class id is the smallest id of the class. Exactly one row of each class stays. The key
    is a hash of id and text.
    """
    make = F.udf(sketch, _SKETCH, useArrow=False)
    texts = written(
        docs.select(
            F.col(id_column).alias("id"),
            F.xxhash64(id_column, text_column).alias("row_key"),
            make(F.col(text_column)).alias("sketch"),
        )
        .select("id", "row_key", "sketch.*")
        .withColumn("row", F.monotonically_increasing_id()),
        "text-sketches",
    )
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first")
    distinct = written(texts.groupBy("digest").agg(first).select("digest", "first.*"), "distinct-texts")
    samples = written(texts.select("row", "samples").join(distinct.select("row"), "row", "left_semi"), "samples")
    members = _sample_groups(samples)
    # Only these texts are ever compared, so the others' words are left out of all later joins.
    words = written(texts.select("row", "words").join(members.select("row"), "row", "left_semi"), "words-to-compare")
    links = written(_verified(written(_pairs_with_leaders(members, samples), "candidate-pairs"), words), "leader-links")
    labels = component_labels(links)
    further = written(_verified(written(_pairs_between_classes(members, samples, words, labels), "further-pairs"), words), "further-links")
    if not further.isEmpty():
        labels = component_labels(labels.select(F.col("node").alias("a"), F.col("label").alias("b")).unionByName(further))
    labelled = distinct.join(labels, F.col("row") == F.col("node"), "left").withColumn(
        "label", F.coalesce("label", "row")
    )
    heads = labelled.groupBy("label").agg(F.min(F.struct("no_id", "id", "row")).alias("head"))
    classes = written(labelled.join(heads, "label").select("digest", "head.id", "head.row"), "text-classes")
    return (
        texts.select(F.col("id").alias(id_column), "row_key", "digest", F.col("row").alias("own_row"))
        .join(classes, "digest")
        .select(id_column, F.col("id").alias("class_id"), (F.col("own_row") == F.col("row")).alias("stays"), "row_key")
    )


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of each class, with all its columns."""
    classes = near_duplicate_classes(docs, id_column, text_column)
    stays = written(classes.where("stays").select("row_key"), "near-copies-kept")
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(id_column, text_column).alias("row_key"))
    # Rows that repeat both id and text share a key; the first of them stays.
    place = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return rows.join(stays, "row_key", "left_semi").withColumn("place", place).where("place = 1").select("doc.*")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of its near-duplicates."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents")).drop("row_key")
