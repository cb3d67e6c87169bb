"""Toxicity scores from gradient-boosted trees over dense features of a text.

A lexicon is mined from labelled texts: words and word beginnings that stand in many
different places of toxic texts and hardly ever in clean ones. The features are the density
of its terms, how often they stand near a second-person word, and the rates of capitals,
punctuation and obfuscated spelling. Trees are fitted on labelled rows and their output is
calibrated by isotonic regression.

The lexicon is mined from at most ``LEXICON_TEXTS`` texts of each label and the trees are
fitted on at most ``FIT_TEXTS`` rows, both picked by hash; all texts are scored whole. Null
texts count as empty and get a score like any text without findings. Rows whose labels
disagree count as toxic. Without labelled rows of both kinds every score is the share of toxic labels, or 0.
An empty input gives an empty result.
"""

from __future__ import annotations

import math
import re

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.session import written
from freightlens.sources.tables import read_table

LEXICON_TEXTS = 4000
FIT_TEXTS = 200_000
LEXICON_TERMS = 2000
TOXIC_FROM = 0.7

# Least number of different texts, and of different words before it, that a lexicon term needs.
LEAST_PLACES = 3
MOST_CLEAN_SHARE = 0.05
BEGINNINGS = (4, 5)

# Second-person words in English, French, German and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself yourselves u ur tu te toi ton ta tes vous votre vos du dich dir dein deine deinen deiner "
    "ihr euch euer eure sie ihnen tú ti tus usted ustedes vos vosotros".split()
)
NEAR = 5

# Digits and signs that stand for letters in obfuscated spelling.
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")

_WORD = re.compile(r"[^\W_](?:[\w@$!*]*[^\W_])?")
_OBFUSCATED = re.compile(r"[^\W\d_][\d@$!*]+[^\W\d_]")


def _sample(labels: DataFrame, most: int) -> DataFrame:
    """At most about ``most`` rows of each label, picked by hash."""
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = F.create_map(*[F.lit(x) for kind, n in counts.items() for x in (kind, min(1.0, most / n))])
    return labels.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share[F.col("toxic")] * 1_000_000)


def _placed(word, before) -> F.Column:
    return F.struct(word.alias("word"), before.alias("before"))


def mine_lexicon(texts: DataFrame) -> list[str]:
    """Terms that tell toxic texts from clean ones, out of ``text`` and ``toxic``; beginnings end in ``*``.

    Different texts and different preceding words are counted in 64 hash cells each, which
    is enough to tell a word used in many places from one that a few copied texts share.
    """
    words = F.split(F.lower("text"), r"[^\p{L}]+")
    pairs = F.zip_with(words, F.concat(F.array(F.lit("")), words), _placed)
    exploded = texts.select("toxic", F.xxhash64("text").alias("of"), F.explode(pairs).alias("pair")).select(
        "toxic", "of", F.col("pair.word").alias("word"), F.col("pair.before").alias("before")
    )
    beginnings = [F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in BEGINNINGS]

    def cells(value):
        return F.bit_count(F.bit_or(F.when(F.col("toxic") == 1, F.expr(f"shiftleft(1L, int(pmod({value}, 64)))"))))

    places = F.least(cells("of"), cells("xxhash64(before)"))
    terms = (
        exploded.where(F.length("word") > 2)
        .select("toxic", "of", "before", F.explode(F.array("word", *beginnings)).alias("term"))
        .where("term is not null")
        .groupBy("term")
        .agg(places.alias("places"), F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
        .where((F.col("places") >= LEAST_PLACES) & (F.col("n") - F.col("toxic") <= MOST_CLEAN_SHARE * F.col("n")))
        .orderBy(F.desc("places"), F.desc("toxic"), "term")
        .limit(LEXICON_TERMS)
    )
    return [r["term"] for r in terms.collect()]


def text_features(text: str | None, lexicon: frozenset[str]) -> list[float]:
    """The dense features of one text."""
    text = text or ""
    found = _WORD.findall(text)
    words = [w.lower() for w in found]
    count = max(len(words), 1)
    odd = {i for i, w in enumerate(words) if not w.isalpha() and _OBFUSCATED.search(w)}
    plain = {w: w for w in set(words)} | {words[i]: words[i].translate(LOOKALIKES) for i in odd}
    toxic = {w for w, p in plain.items() if p in lexicon or any(len(p) > n and p[:n] + "*" in lexicon for n in BEGINNINGS)}
    hits = [i for i, w in enumerate(words) if w in toxic] if toxic else []
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
    letters = max(len(text), 1)
    return [
        len(hits) / count,
        math.log1p(len(hits)),
        float(len(toxic)),
        near / count,
        sum(w.isupper() and len(w) > 1 for w in found) / count,
        (text.count("!") + text.count("?")) / letters,
        len(odd) / count,
        math.log1p(len(words)),
    ]


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and ``score`` of every row of ``docs``, learned from ``labels`` (the id and ``toxic``)."""
    known = written(
        labels.where(f"{id_column} is not null and toxic in (0, 1)")
        .groupBy(F.col(id_column).alias("id"))
        .agg(F.max("toxic").cast("int").alias("toxic")),
        "toxicity-labels",
    )
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    kinds = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(kinds) < 2:
        return texts.select(F.col("id").alias(id_column), F.lit(float(kinds.get(1, 0) > 0)).alias("score"))
    chosen = F.broadcast(written(_sample(known, LEXICON_TEXTS), "lexicon-texts"))
    lexicon = frozenset(mine_lexicon(texts.join(chosen, "id").select("text", "toxic")))
    features = F.udf(lambda text: text_features(text, lexicon), "array<double>", useArrow=False)
    rows = written(texts.select("id", features("text").alias("features")), "toxicity-features")
    fit = written(
        rows.join(_sample(known, FIT_TEXTS // 2), "id").select(
            array_to_vector("features").alias("features"), F.col("toxic").cast("double").alias("label")
        ),
        "toxicity-fit",
    )
    if fit.select("label").distinct().count() < 2:
        return rows.select(F.col("id").alias(id_column), F.lit(kinds[1] / sum(kinds.values())).alias("score"))
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=1).fit(fit)

    def margin(frame):
        return trees.transform(frame).withColumn("margin", vector_to_array("rawPrediction")[1])

    calibration = IsotonicRegression(featuresCol="margin", predictionCol="score").fit(margin(fit).select("margin", "label"))
    scored = calibration.transform(margin(rows.select("id", array_to_vector("features").alias("features"))))
    return scored.select(F.col("id").alias(id_column), F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a third of the ids is held out from learning."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    return score_toxicity(read_table(spark, data_dir, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )
