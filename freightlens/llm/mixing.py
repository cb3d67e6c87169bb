"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. A document is first taken as many whole times as
its source's target allows for all of its documents. What is left of the target is filled by
an order sample: documents are ranked by the odds of their own random number divided by the
odds of their inclusion, and the lowest ranks are taken until the words are reached. The
random numbers are hashes of id and text, so every run takes the same documents.

The cut of a source is found from a histogram of ranks and the rows of one histogram cell,
so neither a large source nor the whole corpus is ever sorted in one task, and documents are
then picked where they are read.

A null text has no words; a null source is a source of its own, last in order. Rows alike in
id and text share one random number and are taken together. Documents without words are
taken like others but add nothing. An empty input gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.session import written
from freightlens.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHT_CYCLE = (1, 2, 3)
MOST_COPIES = 3

# Cells of the rank histogram kept for each source.
_CELLS = 4096


def word_count(text) -> F.Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Adds ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order weigh 1, 2, 3, 1, ... and share the sum of all sizes. No
    target exceeds ``MOST_COPIES`` times its source's size: the excess goes to the others by
    weight. With sources sorted by how soon they fill up, the share per unit of weight is the
    one at the first source that it does not fill.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in WEIGHT_CYCLE])
    weighed = sizes.withColumn(
        "weight", F.get(cycle, (F.row_number().over(in_order) - 1) % len(WEIGHT_CYCLE))
    ).withColumn("most", F.col("source_size") * float(MOST_COPIES))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("most") / F.col("weight"), "weight", "source")
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    shared = weighed.withColumn("share", left / sharing)
    open_share = F.when(F.col("share") * F.col("weight") <= F.col("most"), F.col("share"))
    return shared.withColumn("share", F.max(open_share).over(everything)).select(
        "source",
        "source_size",
        F.least("most", F.coalesce(F.col("share") * F.col("weight"), F.col("most"))).alias("target"),
    )


def _rank(draw, inclusion) -> F.Column:
    """Pareto rank in [0, 1]: the ratio r of the two odds, as r / (1 + r)."""
    uniform = (F.shiftrightunsigned(draw, 12) + 0.5) / float(2**52)
    chosen, missed = uniform * (1 - inclusion), (1 - uniform) * inclusion
    return chosen / (chosen + missed)


def source_cuts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """How often each source's documents are taken: ``whole`` times, and once more up to rank ``cut``.

    ``sizes`` has ``source``, ``size`` and ``draw``. The cut is where the words taken come
    nearest to the target.
    """
    plan = targets.select(
        F.col("source").alias("of"),
        "source_size",
        "target",
        F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).alias("whole"),
    ).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    plan = plan.withColumn("inclusion", F.col("rest") / F.greatest("source_size", F.lit(1)))
    ranked = (
        sizes.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .where("inclusion > 0 and size > 0")
        .withColumn("rank", _rank(F.col("draw"), F.col("inclusion")))
        .withColumn("cell", F.floor(F.col("rank") * _CELLS))
    )
    cells = ranked.groupBy("of", "rest", "cell").agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("of").orderBy("cell")
    edge = (
        cells.withColumn("reached", F.sum("words").over(upto))
        .withColumn("before", F.col("reached") - F.col("words"))
        .where("before < rest and reached >= rest")
        .select(F.col("of").alias("edge_of"), F.col("cell").alias("edge_cell"), "before")
    )
    rows = (
        ranked.join(edge, F.col("of").eqNullSafe(F.col("edge_of")) & (F.col("cell") == F.col("edge_cell")))
        .groupBy("of", "rest", "before", "edge_cell", "rank", "draw")
        .agg(F.sum("size").alias("words"))
    )
    by_rank = Window.partitionBy("of").orderBy("rank", "draw")
    cut = (
        rows.withColumn("middle", F.col("before") + F.sum("words").over(by_rank) - F.col("words") / 2)
        .groupBy(F.col("of").alias("cut_of"))
        .agg(
            F.max(F.when(F.col("middle") < F.col("rest"), F.struct("rank", "draw"))).alias("last"),
            F.first("edge_cell").alias("edge_cell"),
        )
        # With no row of the edge cell taken, the cut lies just below that cell.
        .select(
            "cut_of",
            F.coalesce(F.col("last.rank"), F.col("edge_cell") / _CELLS).alias("cut"),
            F.coalesce(F.col("last.draw"), F.lit(-(2**63))).alias("cut_draw"),
        )
    )
    return plan.join(cut, F.col("of").eqNullSafe(F.col("cut_of")), "left").drop("cut_of", "rest")


def _copies(draw) -> F.Column:
    rank = _rank(draw, F.col("inclusion"))
    below = (rank < F.col("cut")) | ((rank == F.col("cut")) & (draw <= F.col("cut_draw")))
    return F.col("whole") + F.when(below & (F.col("inclusion") > 0), 1).otherwise(0)


def _draw(id_column: str, text_column: str) -> F.Column:
    return F.xxhash64(F.col(id_column), F.col(text_column))


def plan_mix(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source"
) -> tuple[DataFrame, DataFrame]:
    """The size of each document, and for each source its size, target and cut."""
    sizes = written(
        docs.select(
            F.col(id_column).alias("id"),
            F.col(source_column).alias("source"),
            word_count(F.col(text_column)).alias("size"),
            _draw(id_column, text_column).alias("draw"),
        ),
        "document-sizes",
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = written(source_targets(totals), "source-targets")
    return sizes, written(source_cuts(sizes, targets), "source-cuts")


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes of it."""
    sizes, cuts = plan_mix(docs)
    return sizes.join(cuts, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * _copies(F.col("draw"))).alias("taken"),
    )


def mix(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source"
) -> DataFrame:
    """The mixed corpus: each document's row as often as the mix takes it, numbered in ``copy`` from 1.

    Columns keep their names; one that is already called ``copy`` is replaced.
    """
    _, cuts = plan_mix(docs, id_column, text_column, source_column)
    columns = [F.col(f"doc.`{c}`") for c in docs.columns if c != "copy"]
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.col(source_column).alias("source"),
        _draw(id_column, text_column).alias("draw"),
    )
    return (
        rows.join(cuts, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("copies", _copies(F.col("draw")))
        .where("copies > 0")
        .select(*columns, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed so that their sources share the words by weight."""
    return mix_report(read_table(spark, data_dir, "documents"))
