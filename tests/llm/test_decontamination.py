"""Benchmark items in documents against an alignment of every item with every document."""

import random
import re

import numpy as np

from quarry.llm import decontamination
from quarry.llm.decontamination import _codes, drop_contaminated, fewest_edits, find_benchmark_leaks, plain, qgram_hashes


def plain_edits(item: str | list[str], text: str | list[str]) -> int:
    """Fewest edits of ``item`` to any part of ``text``, by the textbook table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return min(row)


def changed_words(item: str, text: str) -> int:
    """The same for whole words."""
    return plain_edits(item.split(), text.split())


def fewest_edits_anywhere(item, text, budget):
    return fewest_edits(_codes(item), _codes(text), -len(item), len(text), budget)


def test_alignment_is_the_textbook_one():
    draw = random.Random(3)
    for _ in range(60):
        item = "".join(draw.choices("abcd", k=draw.randrange(1, 30)))
        text = "".join(draw.choices("abcd", k=draw.randrange(0, 50)))
        expected = plain_edits(item, text)
        found = fewest_edits_anywhere(item, text, 30)
        assert found and found[0] == expected
        assert (fewest_edits_anywhere(item, text, expected - 1) is None) or expected == 0


def test_narrow_bands_find_copies_at_their_shift():
    item = _codes("abcdefghij" * 20)
    text = np.concatenate([_codes("x" * 70), item[:90], _codes("??"), item[95:], _codes("yy")])
    assert fewest_edits(item, text, 65, 75, 10) == (5, 70 + 197)
    assert fewest_edits(item, text, 20, 30, 10) is None
    assert fewest_edits(item, item[40:], -45, -35, 40) == (40, 160)


def test_plain_text_has_the_words_of_the_regular_expression():
    many_marks = "".join(f"w{chr(code)}" for code in range(0x2000, 0x2C00))
    texts = ["", " ", "...", "_", "One\u2028two\x1f\0three", "İstanbul ²½ x_1, «naïve»—日本語。", "a\ud800b", many_marks]
    assert [plain(text) for text in texts] == [" ".join(re.findall(r"\w+", text.lower())) for text in texts]


def test_words_of_joined_texts_keep_their_numbers_and_gaps():
    search = decontamination.ItemSearch([(1, "süß is the ration " * 4), (2, "pi")], 8, 0.08, 0.2, 40)
    texts = ["", "the pie is süß", "", "pi", "ration \ud800", ""]
    expected = [search.numbers.get(word, 0) for text in texts for word in (*text.split(), "", "")]
    assert search._joined_word_codes(texts)[: len(expected)].tolist() == expected
    assert [*search(texts)] == [(3, 2, 0, 2)]


def test_common_words_and_unchanged_copies_need_no_alignment(monkeypatch):
    item = "old quince behind some crooked fence " + "the " * 6 + "near walnut hedge row under fallen birch timber"
    search = decontamination.ItemSearch([(7, item)], 8, 0.08, 0.2, 40)
    assert len(search.by_char.place) == len(item) // 8
    assert [*search([f"so {item} then"])] == [(0, 7, 0, len(item) + 3)]

    def unexpected(*_):
        raise AssertionError("aligned")

    monkeypatch.setattr(decontamination, "fewest_edits", unexpected)
    assert [*search(["the " * 40 + "end", ""])] == []
    assert [*search([f"a{item}s {item}", item])] == [(0, 7, 0, len(item) + 1), (1, 7, 0, len(item))]


def test_finds_every_copy_within_the_edit_budget(spark):
    draw = random.Random(5)
    vocabulary = "the of and ration enter ble tion over hand süß wörld ing atom re".split()

    def prose(n):
        return " ".join(draw.choice(vocabulary) + draw.choice(["", "er", "ed", "s"]) for _ in range(n))

    items = [(i, prose(draw.randrange(9, 60))) for i in range(30)]
    rows = []
    for i in range(120):
        text = prose(draw.randrange(0, 120))
        if i % 2:
            item = list(draw.choice(items)[1])
            for _ in range(draw.randrange(0, 1 + len(item) // 9)):
                at = draw.randrange(len(item))
                item[at : at + draw.randrange(2)] = draw.choice(["", "x", "é"])
            text += ".\n" + "".join(item).upper().replace(" ", "  ") + "! " + prose(draw.randrange(0, 50))
        rows.append((i // 3, text, i))  # ids repeat
    rows += [(900, None, 0), (901, "", 0), (902, items[3][1] * 400, 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, item_id int").repartition(5)
    benchmark = spark.createDataFrame([*items, (77, None), (78, "short"), (79, "")], "item_id long, text string")

    expected = []
    for doc_id, text, _ in rows[:-1]:
        for item_id, item in items:
            own = plain(item)
            budget = min(int(len(own) * 0.08), len(own) // 8 - 1)
            if len(own) >= 40 and (found := fewest_edits_anywhere(own, plain(text or ""), budget)):
                expected.append((doc_id, item_id, found[0]))
            elif len(own) >= 40 and changed_words(own, plain(text or "")) <= len(own.split()) // 5:
                expected.append((doc_id, item_id, plain_edits(own, plain(text or ""))))
    found = [(r.doc_id, r.item_id, r.edits) for r in find_benchmark_leaks(documents, benchmark).collect()]
    assert sorted(r for r in found if r[0] != 902) == sorted(expected)
    assert (902, 3, 0) in found
    assert len(expected) > 40 and max(edits for *_, edits in expected) > 5
    blocks = find_benchmark_leaks(documents, benchmark, block_chars=500).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in blocks) == sorted(found)

    clean = drop_contaminated(documents, benchmark)
    assert clean.columns == documents.columns
    assert {r.doc_id for r in clean.collect()} == {d for d, *_ in rows} - {d for d, *_ in found}


def test_finds_copies_with_one_word_in_ten_exchanged(spark):
    draw = random.Random(11)
    vocabulary = ["".join(draw.choices("abcdefghiklmnoprstuw", k=draw.randrange(1, 12))) for _ in range(2000)]
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.randrange(12, 70)))) for i in range(80)]
    rows = []
    for i, item in items:
        words = item.split()
        for at in draw.sample(range(len(words)), -(-len(words) // 10)):
            words[at] = draw.choice(vocabulary)
        rows.append((i, " ".join([*draw.choices(vocabulary, k=50), *words, *draw.choices(vocabulary, k=50)])))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_benchmark_leaks(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i, _ in items]
    texts = dict(rows)
    assert all(r.edits == plain_edits(items[r.item_id][1], texts[r.doc_id]) for r in found)


def test_short_items_count_as_whole_words_only(spark):
    items = spark.createDataFrame([(1, "What is pi?"), (2, "Pi"), (3, "what is  PI"), (4, "...")], "item_id long, text string")
    texts = ["So: what is pi? What is pi?", "what is pie", "a pi", "what is", "somewhat is pi", None]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = sorted(map(tuple, find_benchmark_leaks(documents, items).collect()))
    assert found == [(0, 1, 0, 13), (0, 2, 0, 13), (0, 3, 0, 13), (2, 2, 0, 4), (4, 2, 0, 14)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "x" * 50)], "item_id long, text string")
    assert find_benchmark_leaks(none, items).collect() == []
    assert find_benchmark_leaks(none, items.limit(0)).collect() == []
    assert len(qgram_hashes(np.arange(5), 8)) == 0
