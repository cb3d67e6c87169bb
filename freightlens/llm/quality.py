"""Quality filtering by importance resampling.

Two bag-of-n-gram models, one of texts labelled good and one of the whole corpus, share a
fixed number of hashed buckets. A text's log weight is the log ratio of its probabilities
under the two. A random Gumbel number is added and the k largest sums stay, which draws k
texts without replacement in proportion to their weights. The random numbers are hashes of
id and text, so every run keeps the same texts.

k is the number of texts whose weight reaches the cut that tells good from bad labelled
texts best. The corpus model counts every text; the good model and the cut are fitted on at
most about ``LABELLED_TEXTS`` labelled rows, picked by hash.

Null and empty texts have the log weight 0. Rows alike in id and text stay or go together.
Without good labelled texts, or without bad ones to set the cut, everything stays.
An empty input gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.session import written
from freightlens.sources.tables import read_table

BUCKETS = 1 << 14
LABELLED_TEXTS = 20_000

_TOKEN = re.compile(r"\w+|[^\w\s]+")
_SMOOTHING = 1.0


def ngram_buckets(text: str | None) -> np.ndarray:
    """Buckets of the text's words, runs of punctuation, and pairs of neighbours.

    A pair is hashed as the difference of its two hashes, so all immediate repetitions meet in one bucket.
    """
    tokens = _TOKEN.findall(text or "")
    single = np.fromiter((crc32(t.encode("utf-8", "replace")) for t in tokens), np.uint32, len(tokens))
    pairs = (single[1:] - single[:-1]) * np.uint32(0x9E3779B1)
    return np.concatenate([single, pairs]) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for text, good in zip(batch["text"], batch["good"]):
            found = np.bincount(ngram_buckets(text), minlength=BUCKETS)
            counts[0] += found
            if good:
                counts[1] += found
    yield pd.DataFrame({"bucket": np.arange(BUCKETS), "everything": counts[0], "good": counts[1]})


def _log_weight(text: str | None, ratios: np.ndarray) -> float:
    return float(ratios[ngram_buckets(text)].sum())


def _best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight from which labelled texts are kept so that both kinds are told apart best."""
    order = np.argsort(weights)
    good = good[order]
    lost = np.r_[0, np.cumsum(good)] / good.sum()
    passed = 1 - np.r_[0, np.cumsum(~good)] / (~good).sum()
    best = int(np.argmin(lost + passed))
    ordered = np.r_[weights[order], np.inf]
    return float(ordered[best] if best == 0 else (ordered[best - 1] + ordered[best]) / 2)


def _gumbel(id_column: str, text_column: str) -> F.Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(id_column, text_column), 12) + 0.5) / float(2**52)
    return -F.log(-F.log(uniform))


def _kth_largest(keys: DataFrame, k: int, total: int) -> float:
    """The k-th largest ``key``: only rows near it by a quantile sketch are sorted."""
    near = [max(0.0, 1 - k / total - 0.001), min(1.0, 1 - k / total + 0.001)]
    low, high = keys.agg(F.percentile_approx("key", near, 10_000)).first()[0]
    above = keys.where(F.col("key") > high).count()
    between = keys.where(F.col("key").between(low, high))
    if not above < k <= above + between.count():
        between, above = keys, 0
    return between.orderBy(F.desc("key")).offset(k - above - 1).limit(1).first()["key"]


class QualityModel:
    """Log ratios of the two n-gram models, and the cut between good and bad."""

    def __init__(self, docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text"):
        """Learns from ``docs`` and from ``labels`` (the id and ``quality``, 1 for good)."""
        self.id_column, self.text_column = id_column, text_column
        known = labels.where(f"{id_column} is not null and quality in (0, 1)").groupBy(F.col(id_column).alias("known"))
        known = written(known.agg((F.min("quality") == 1).alias("good")), "quality-labels")
        share = min(1.0, LABELLED_TEXTS / max(known.count(), 1))
        sample = F.broadcast(
            written(known.where(F.pmod(F.xxhash64("known"), F.lit(1_000_000)) < share * 1_000_000), "quality-sample")
        )
        texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(
            sample, F.col("id") == F.col("known"), "left"
        )
        counts = (
            texts.select("text", F.coalesce("good", F.lit(False)).alias("good"))
            .mapInPandas(_count, "bucket long, everything long, good long")
            .groupBy("bucket")
            .agg(F.sum("everything").alias("everything"), F.sum("good").alias("good"))
            .orderBy("bucket")
            .toPandas()
        )
        self.ratios, self.cut = np.zeros(BUCKETS), -np.inf
        if len(counts) and counts["good"].sum():
            models = counts[["good", "everything"]].to_numpy() + _SMOOTHING
            self.ratios = np.log(models / models.sum(axis=0)) @ [1, -1]
            fitted = texts.where("good is not null").select(self.log_weight("text").alias("weight"), "good").toPandas()
            good = fitted["good"].to_numpy(bool)
            if not good.all():
                self.cut = _best_cut(fitted["weight"].to_numpy(), good)

    def log_weight(self, text_column: str) -> F.Column:
        return F.udf(partial(_log_weight, ratios=self.ratios), "double", useArrow=False)(F.col(text_column))

    def _keyed(self, docs: DataFrame) -> DataFrame:
        return docs.withColumn("weight", self.log_weight("text")).withColumn("key", F.col("weight") + _gumbel("id", "text"))

    def resample(self, docs: DataFrame) -> tuple[DataFrame, float]:
        """The id, ``weight`` and ``key`` of each row, and the key from which rows stay."""
        texts = docs.select(F.col(self.id_column).alias("id"), F.col(self.text_column).alias("text"))
        keys = written(self._keyed(texts).drop("text"), "quality-keys")
        total, k = keys.agg(F.count("*"), F.count_if(F.col("weight") >= self.cut)).first()
        return keys, _kth_largest(keys, k, total) if 0 < k < total else (-np.inf if k else np.inf)


def keep_good(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that the resampling keeps, with all their columns."""
    model = QualityModel(docs, labels, id_column, text_column)
    _, lowest = model.resample(docs)
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return model._keyed(rows).where(F.col("key") >= lowest).select("doc.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its log weight and whether the resampling keeps it."""
    docs = read_table(spark, data_dir, "documents")
    keys, lowest = QualityModel(docs, read_table(spark, data_dir, "labels")).resample(docs)
    return keys.select(
        F.col("id").alias("doc_id"), F.col("weight").alias("log_weight"), (F.col("key") >= lowest).alias("kept")
    )
