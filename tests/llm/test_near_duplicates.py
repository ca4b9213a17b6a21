"""Near-duplicate classes against all pairs of a small corpus."""

import random

import numpy as np
import pytest

from quarry.llm.near_duplicates import (
    WeightedSampler, _weigh, drop_near_duplicates, inverse_frequencies, likely_pairs, near_duplicate_classes, shingles,
    signatures, slot_sketch, smallest_connected, weighted_jaccard, word_hashes,
)
from quarry.session import new_work_dir


def brute_force(rows, idf, similarity=0.8):
    """Smallest linked id per document, from the similarities of all pairs."""
    sets = {}
    for doc_id, text in rows:
        words = next(word_hashes([text or ""]))
        if len(words):
            sets[doc_id] = _weigh(words, 5, idf)
    root = {doc_id: doc_id for doc_id, _ in rows}
    ids, changed = sorted(sets), True
    links = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1 :] if weighted_jaccard(sets[a], sets[b]) >= similarity]
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(7)
    vocabulary = [f"w{i}é" for i in range(3000)]
    shared = " ".join(draw.choices(vocabulary, k=40))  # a passage that many documents hold
    out = []
    for _ in range(60):
        words = draw.choices(vocabulary, k=draw.randrange(60, 300))
        out.append(" ".join(words))
        for _ in range(draw.randrange(4)):
            near = list(words)
            for _ in range(draw.randrange(1, 5)):
                near[draw.randrange(len(near))] = draw.choice(vocabulary)
            out.append(draw.choice([" ", "\n"]).join(near).upper())
        out.append(f"{shared} {' '.join(draw.choices(vocabulary, k=60))}")
    out += [out[0]] * 5 + ["one two", "One, two!", "one three", "", "", " !! ", None, "long " * 30_000, "long " * 30_001]
    return [(i * 13 % 1009, text) for i, text in enumerate(out)]


def test_same_classes_as_all_pairs(spark, rows):
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, class_id int").repartition(6)
    expected = brute_force(rows, inverse_frequencies(documents, 5))
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(documents).collect()}
    assert len(set(expected.values())) < len(rows) - 60
    assert found == expected
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_repeated_rows_rows_without_id_and_empty_tables(spark):
    text = "a b c d e f g"
    documents = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text), (3, "x")], "doc_id long, text string")
    classes = near_duplicate_classes(documents).collect()
    assert sorted(map(tuple, classes), key=str) == [(1, 1), (1, 1), (2, 1), (3, 3), (None, None)]
    assert near_duplicate_classes(documents.limit(0)).collect() == []


def test_many_copies_and_an_id_with_several_texts(spark):
    rows = [(i, "a b c d e f g") for i in range(10, 400)] + [(500, "h i j k l m"), (399, "H i, j k l m"), (600, "n o p")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    classes = {tuple(r) for r in near_duplicate_classes(documents).collect()}
    assert classes == {(i, 10) for i in [*range(10, 400), 500]} | {(600, 600)}


def test_samples_agree_as_often_as_sets_are_similar():
    draw = np.random.default_rng(2)
    found = np.unique(draw.integers(0, 2**63, 600, "uint64"))
    a, b = (found[:450], draw.random(450) * 9 + 0.5), (found[100:], draw.random(len(found) - 100) * 9 + 0.5)
    b[1][:350] = a[1][100:]
    sampler = WeightedSampler(4000)
    agree = (sampler(*a) == sampler(*b)).mean()
    assert agree == pytest.approx(weighted_jaccard(a, b), abs=0.04)


def test_sketches_keep_pairs_that_repeat_a_passage(spark):
    draw = random.Random(4)
    passage = " ".join(f"p{i}" for i in range(12))
    idf = np.full(1 << 22, 6.0, "float32")
    sets = []
    for times in (300, 320, 345, 1000, 1080, 3000, 3200):  # the rest of each text is its own
        own = " ".join(f"w{draw.randrange(10**6)}" for _ in range(300))
        sets.append(_weigh(next(word_hashes([f"{passage} " * times + own])), 5, idf))
    band = np.array([9], "int64").tobytes()
    rows = [(9, i, 0.7, bytearray(band + slot_sketch(*own).tobytes()), len(sets)) for i, own in enumerate(sets)]
    known = spark.createDataFrame(rows, "band long, doc long, similarity double, signature binary, n long")
    similar = {(i, j) for i in range(7) for j in range(i + 1, 7) if weighted_jaccard(sets[i], sets[j]) >= 0.8}
    assert len(similar) >= 4
    assert similar <= {(r.a, r.b) for r in likely_pairs(known, 0.8, 1).collect()}


def test_a_large_group_gives_few_pairs_and_loses_no_link(spark):
    draw = random.Random(11)
    original, rows = [f"w{i}" for i in range(200)], []
    for i in range(120):  # edits of one text; most pairs are near the threshold, on either side
        own = list(original)
        for at in draw.sample(range(200), draw.randrange(2, 6)):
            own[at] = f"x{draw.randrange(10**6)}"
        rows.append((i, " ".join(own)))
    idf = np.full(1 << 18, 6.0, "float32")
    sets = [_weigh(next(word_hashes([text])), 5, idf) for _, text in rows]
    links = [(i, j) for i in range(120) for j in range(i + 1, 120) if weighted_jaccard(sets[i], sets[j]) >= 0.8]
    assert 500 < len(links) < 5000

    texts = spark.createDataFrame(rows, "doc_id long, text string")
    signed = signatures(texts, texts.selectExpr("doc_id", "array(9L) as bands"), idf, 5)
    known = signed.selectExpr("9L as band", "doc", "0.7D as similarity", "signature", "120L as n")
    found = likely_pairs(known, 0.8, 1, block=30).collect()
    assert len(found) < 120
    assert {(r.a, r.b) for r in found} <= set(links)
    assert all(r.similarity == weighted_jaccard(sets[r.a], sets[r.b]) for r in found)

    def groups(pairs):
        root = list(range(120))
        for a, b in pairs:
            root = [root[a] if r == root[b] else r for r in root]
        return len(set(root)), sorted(root.count(r) for r in set(root))

    assert groups((r.a, r.b) for r in found) == groups(links)


def test_groups_of_long_texts(spark):
    draw = random.Random(3)
    original, rows = [f"w{i}" for i in range(2600)], []
    for i in range(16):
        own = list(original)
        for at in draw.sample(range(2600), draw.choice([5, 12, 15, 20])):
            own[at] = f"x{draw.randrange(10**6)}"
        rows.append((i, " ".join(own[: 1900 if i % 4 == 3 else 2600])))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    expected = brute_force(rows, inverse_frequencies(documents, 5))
    assert 1 < len(set(expected.values())) < 16
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(documents).collect()} == expected


def test_shingles_of_short_texts():
    words = next(word_hashes(["one two three"]))
    assert len(shingles(words, 5)[0]) == 1
    assert len(shingles(words[:0], 5)[0]) == 0
    assert shingles(np.tile(words, 4), 3)[1].sum() == 10


def test_connected_nodes_in_long_chains(spark):
    pairs = [(i, i + 1) for i in range(100, 160)] + [(7, 130), (3, 4), (4, 5), (5, 3), (9, 9), (900, 800)]
    links = spark.createDataFrame(pairs, "a long, b long")
    roots = {r.node: r.root for r in smallest_connected(links, new_work_dir(spark, "connected")).collect()}
    expected = {i: 7 for i in range(100, 161)} | {4: 3, 5: 3, 900: 800}
    assert {n: r for n, r in roots.items() if n != r} == expected
