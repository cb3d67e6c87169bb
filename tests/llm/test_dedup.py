"""Exact and near-duplicate removal against brute force."""

from __future__ import annotations

import hashlib
import random
import re

from freightlens.llm import exact_dedup, near_dedup
from freightlens.llm.components import component_labels

SCHEMA = "doc_id long, text string, digest string"


def _words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def _even(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_copies_match_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", "a  b", "a\tb", "a b ", " a b", "é\x0bx", "é x", "a b"] + ["hot"] * 60
    rows = [(i if i != 5 else None, rng.choice(texts), "x") for i in range(300)] + [(7, "hot", "y"), (7, "hot", "y")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = exact_dedup.mark_copies(docs).collect()
    groups: dict[str, list] = {}
    for i, text, _ in rows:
        groups.setdefault(hashlib.sha256(_even(text).encode()).hexdigest(), []).append(i)
    assert len(got) == len(rows)
    for row in got:
        ids = groups[row["text_sha256"]]
        assert row["group_size"] == len(ids)
        assert row["keep_id"] == min(i for i in ids if i is not None)
    kept = [row["text_sha256"] for row in got if row["kept"]]
    assert sorted(kept) == sorted(groups)
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(_even(r["text"]) for r in left.collect()) == sorted({_even(t) for _, t, _ in rows})


def test_copies_of_nothing(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.mark_copies(empty).count() == 0 and exact_dedup.drop_copies(empty).count() == 0


def _similarity(a, b):
    runs = [{tuple(t.lower().split()[i : i + 5]) for i in range(max(1, len(t.split()) - 4))} for t in (a, b)]
    return len(runs[0] & runs[1]) / len(runs[0] | runs[1])


def test_near_copies_match_brute_force(spark):
    rng = random.Random(2)
    texts = {}
    for group in range(25):
        base = _words(rng, rng.choice([30, 120, 400]))
        texts[len(texts)] = " ".join(base)
        for _ in range(group % 4):
            copy = list(base)
            for _ in range(max(1, len(copy) // 60)):
                copy[rng.randrange(len(copy))] = "changed"
            texts[len(texts)] = " ".join(copy).upper()
    phrase = "one line that stands in many texts "
    for _ in range(20):  # a repeated common line does not make texts alike
        texts[len(texts)] = phrase * 30 + " ".join(_words(rng, 60))
    odd = [(900, None, "x"), (901, "", "x"), (902, "too short", "x"), (903, "Too  short", "x"), (None, "too short", "x")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + odd, SCHEMA)
    rows = near_dedup.near_duplicate_classes(docs).collect()
    assert len(rows) == len(texts) + len(odd)
    found = {r["doc_id"]: r["class_id"] for r in rows}
    assert found[901] == 900 and found[903] == found[902] == found[None] == 902
    label = {i: i for i in texts}
    for i in texts:
        for j in range(i):
            if _similarity(texts[i], texts[j]) >= 0.8:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    assert {i: found[i] for i in texts} == label
    assert sum(r["stays"] for r in rows) == len(set(found.values()))
    left = near_dedup.drop_near_copies(docs.unionByName(docs.where("doc_id = 3")))
    assert left.columns == docs.columns and left.count() == len(set(found.values()))


def test_a_large_group_of_near_copies_is_one_class(spark):
    rng = random.Random(3)
    base = _words(rng, 150)
    rows = [(0, " ".join(base), "x")]
    for i in range(1, 400):
        copy = list(base)
        copy[rng.randrange(len(copy))] = f"new{i}"
        rows.append((i, " ".join(copy), "x"))
    classes = near_dedup.near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).select("class_id").distinct()
    assert classes.count() == 1


def test_no_link_is_lost_in_a_large_group(spark):
    rng = random.Random(8)
    texts = []
    base = _words(rng, 200)
    for _ in range(150):  # half of the places differ from pair to pair, four of them within a pair
        chosen = [rng.randrange(2) for _ in range(24)]
        for flipped in ([], rng.sample(range(24), 4)):
            copy = list(base)
            for i, choice in enumerate(chosen):
                copy[8 * i + 4] = f"option{choice ^ (i in flipped)}"
            texts.append(" ".join(copy))
    sketches = [near_dedup.sketch(t) for t in texts]
    label = list(range(len(texts)))
    for i, (words, _, samples) in enumerate(sketches):
        for j, (others, _, other_samples) in enumerate(sketches[:i]):
            if label[i] != label[j] and sum(map(int.__eq__, samples, other_samples)) >= near_dedup.EQUAL_SAMPLES:
                if near_dedup.aligned_similarity(words, others) >= near_dedup.SIMILARITY:
                    old, new = max(label[i], label[j]), min(label[i], label[j])
                    label = [new if v == old else v for v in label]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert [found[i] for i in range(len(texts))] == label


def test_texts_that_only_stem_from_one_original_are_not_paired_with_each_other(spark, monkeypatch):
    rng = random.Random(9)
    base = _words(rng, 150)
    texts = [base]
    for i in range(300):
        copy = list(base)
        for place in rng.sample(range(150), 6):
            copy[place] = f"new{i}x{place}"
        texts.append(copy)
    tables = {}
    write = near_dedup.written
    monkeypatch.setattr(near_dedup, "written", lambda df, job: tables.setdefault(job, write(df, job)))
    docs = spark.createDataFrame([(i, " ".join(t), "x") for i, t in enumerate(texts)], SCHEMA)
    near_dedup.near_duplicate_classes(docs)
    assert tables["further-pairs"].count() < len(texts)


def test_texts_with_the_passages_of_their_leader_in_another_order_find_each_other(spark):
    rng = random.Random(10)
    base = _words(rng, 200)
    turned = base[100:] + base[:100]
    texts = [base] + [turned[:i] + ["new"] * (i > 0) + turned[i + 1 :] for i in (0, 50, 150)]
    sketches = [near_dedup.sketch(" ".join(t)) for t in texts]
    rows = spark.createDataFrame([(i, bytearray(s[0]), s[2]) for i, s in enumerate(sketches)], "row long, words binary, samples array<long>")
    members = spark.createDataFrame([(i, [0]) for i in range(4)], "row long, leaders array<long>")
    apart = spark.createDataFrame([], "node long, label long")
    pairs = near_dedup._pairs_between_classes(members, rows.select("row", "samples"), rows.select("row", "words"), apart).collect()
    assert {(1, 2), (1, 3), (2, 3)} <= {tuple(pair) for pair in pairs}


def test_near_copies_of_nothing(spark):
    assert near_dedup.near_duplicate_classes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_alignment_follows_order():
    words = _words(random.Random(4), 300)
    packed = [near_dedup.sketch(" ".join(w))[0] for w in (words, words[150:] + words[:150], words[:290])]
    assert near_dedup.aligned_similarity(packed[0], packed[0]) == 1.0
    assert near_dedup.aligned_similarity(packed[0], packed[1]) < 0.8 < near_dedup.aligned_similarity(packed[0], packed[2])


def test_component_labels_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 103), (101, 103)], "a long, b long")
    labels = {r["node"]: r["label"] for r in component_labels(links).collect()}
    assert all(labels[i] == 0 for i in range(61)) and labels[101] == labels[103] == 100
