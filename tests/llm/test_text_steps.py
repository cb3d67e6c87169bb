"""Quality, toxicity, benchmark passages, mixing and language-model scores on small made-up texts."""

from __future__ import annotations

import collections
import math
import os
import random

import numpy as np
from pyspark.sql import functions as F

from freightlens.llm import decontamination, mixing, quality, toxicity

DOCS = "doc_id long, text string, source string, key string"
ITEM = "Tom walks 5 km every day and then runs another 3 km with Anna before Tom eats 2 apples. How far does Tom go?"
CHANGED = "Jim walks 7 km every day and then runs another 4 km with Beth before Jim eats 9 apples. How far does Jim go?"


def _prose(rng, n=60):
    return " ".join(rng.choice("the of and river stone light paper under green walking slowly home".split()) for _ in range(n))


def _docs(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, source, "x") for i, t in enumerate(texts)], DOCS)


def test_benchmark_passages_are_found_also_with_other_values(spark):
    rng = random.Random(1)
    texts = [_prose(rng) + f" {t} " + _prose(rng) for t in (ITEM, CHANGED, "")] + [None, "", "Tom walks 5 km every day."]
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, "too short"), (4, "")], "item_id long, text string")
    docs = _docs(spark, texts)
    found = {(r["doc_id"], r["item_id"]): r["changed"] for r in decontamination.find_passages(docs, items).collect()}
    assert found == {(0, 1): False, (1, 1): True}
    clean = decontamination.drop_contaminated(docs, items)
    assert clean.columns == docs.columns and sorted(r["doc_id"] for r in clean.collect()) == [2, 3, 4, 5]
    assert decontamination.find_passages(docs.limit(0), items).count() == 0
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == len(texts)


def test_copied_passages_are_found_in_any_case(spark):
    items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    docs = _docs(spark, [ITEM.upper(), ITEM.lower(), CHANGED.replace(" ", "\n ")])
    found = {r["doc_id"]: r["changed"] for r in decontamination.find_passages(docs, items).collect()}
    assert found == {0: False, 1: False, 2: True}


def test_short_items_and_items_of_numbers_are_found(spark):
    numbers = "Add 12 15 18 21 24 27 30 33 36 39"
    items = spark.createDataFrame([(1, "Who wrote Faust?"), (2, numbers)], "item_id long, text string")
    docs = _docs(spark, [f"Then: who wrote Faust? {numbers} now", "Who wrote this about Faust? Add 12 15 18"])
    found = decontamination.find_passages(docs, items).select("doc_id", "item_id").collect()
    assert sorted(map(tuple, found)) == [(0, 1), (0, 2)]


def test_an_item_of_one_common_word_removes_nothing(spark):
    items = spark.createDataFrame([(1, "Yes"), (2, "Yes, no.")], "item_id long, text string")
    docs = _docs(spark, ["He said yes, no doubt.", "Yes", "yes no"])
    assert decontamination.drop_contaminated(docs, items).count() == 3


def test_each_version_of_an_item_in_a_document_counts(spark):
    item = "a train leaves with {} people and at the next stop {} more get on while {} of them get off again"
    items = spark.createDataFrame([(1, item.format(50, 20, 10))], "item_id long, text string")
    docs = _docs(spark, [". ".join(item.format(i + 1, i + 31, i + 61) for i in range(5))])
    assert [r["changed"] for r in decontamination.find_passages(docs, items).collect()] == [True]


def test_a_benchmark_larger_than_one_block_gives_the_same(spark, monkeypatch):
    items = spark.createDataFrame([(i, f"{ITEM} {_prose(random.Random(i), 30)}") for i in range(6)], "item_id long, text string")
    docs = _docs(spark, [r["text"] for r in items.collect()])
    whole = sorted(map(tuple, decontamination.find_passages(docs, items).collect()))
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", 100)
    assert sorted(map(tuple, decontamination.find_passages(docs, items).collect())) == whole and len(whole) >= 6


def test_quality_keeps_good_texts(spark):
    rng = random.Random(2)
    good = [_prose(rng) for _ in range(120)]
    bad = [" ".join([rng.choice(["BUY", "now", "$$$"])] * 50) for _ in range(40)]
    docs = _docs(spark, good + bad + [None, ""])
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(0, 160, 2)] + [(None, 1)], "doc_id long, quality int")
    kept = quality.keep_good(docs, labels)
    ids = {r["doc_id"] for r in kept.collect()}
    assert kept.columns == docs.columns
    assert len(ids & set(range(120))) >= 118 and not ids & set(range(120, 160))
    assert quality.keep_good(docs, labels.limit(0)).count() == docs.count()
    assert quality.keep_good(docs.limit(0), labels).count() == 0


def test_kth_largest_key(spark):
    values = [random.Random(3).gauss(0, 9) for _ in range(3000)] + [1.5] * 50
    keys = spark.createDataFrame([(v,) for v in values], "key double")
    for k in (1, 700, 1500, 3050):
        assert quality._kth_largest(keys, k, len(values)) == sorted(values, reverse=True)[k - 1]


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    texts = []
    for i in range(400):
        words = _prose(rng).split()
        if i % 4 == 0:  # made-up insults
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["grobulon", "snarfling", "snarflet"]))
        texts.append(" ".join(words))
    docs = _docs(spark, texts + [None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(250)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, labels).collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    right = sum((scores[i] >= 0.7) == (i % 4 == 0) for i in range(250, 400))
    assert right >= 147 and scores[400] < 0.5
    assert {r["score"] for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()} == {0.0}
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0


def test_features_see_obfuscated_spelling():
    lexicon = frozenset({"idiot"})
    assert toxicity.text_features("you 1d10t", lexicon)[3] == 0.5
    assert toxicity.text_features("you IDIOT!", lexicon)[4] == 0.5
    assert len(toxicity.text_features(None, lexicon)) == len(toxicity.text_features("x", lexicon))


def test_mixed_rows_keep_columns_of_any_name(spark):
    docs = _docs(spark, ["one two", "three"]).selectExpr("*", "1 as number", "'old' as copy", "7 as `draw.x`")
    mix = mixing.mix(docs)
    assert mix.columns == ["doc_id", "text", "source", *docs.columns[3:-3], "number", "draw.x", "copy"]
    assert {r["copy"] for r in mix.collect()} == {1}


def test_mix_reaches_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, _prose(rng, rng.randrange(1, 40)), rng.choice(["a", "b", "b", "b", "c", None]), "x") for i in range(3000)]
    rows += [(5000, "small source", "z", "x"), (5001, None, "a", "x"), (5002, "", "b", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    report = mixing.mix_report(docs).toPandas()
    assert len(report) == len(rows) and (report["taken"] <= 3 * report["size"]).all()
    size = collections.Counter()
    for _, text, source, _ in rows:
        size[source] += len((text or "").split())
    # Weights 1, 2, 3, 1, 2 for a, b, c, z and the null source; z stops at three times its size.
    rest = sum(size.values()) - 3 * size["z"]
    want = {"a": rest / 8, "b": rest * 2 / 8, "c": rest * 3 / 8, None: rest * 2 / 8, "z": 3 * size["z"]}
    assert all(want[s] <= 3 * size[s] for s in "abc")
    for source, group in report.groupby("source_size"):
        name = next(s for s in size if size[s] == source)
        assert math.isclose(group["target"].iloc[0], want[name], rel_tol=1e-9)
        assert abs(group["taken"].sum() - want[name]) <= 20
    again = mixing.mix_report(docs.repartition(7)).toPandas()
    assert sorted(zip(again["doc_id"], again["taken"])) == sorted(zip(report["doc_id"], report["taken"]))
    mixed = mixing.mix(docs)
    assert mixed.columns == [*docs.columns, "copy"]
    assert mixed.select(F.sum(mixing.word_count(F.col("text")))).first()[0] == report["taken"].sum()
    assert mixing.mix(docs.limit(0)).count() == 0
