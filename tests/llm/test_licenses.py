"""License notices against a plain search of every block."""

import random
import re

from quarry.llm.licenses import NOTICES, PHRASES, Notice, find_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_search(text, block=64, containment=0.8):
    words = WORD.findall((text or "").translate(LOWER))
    wordings = {n: WORD.findall(n.wording) for n in (*PHRASES, *NOTICES)}
    places, labels, score = [], set(), 0.0
    for notice in PHRASES:
        own = wordings[notice]
        places += [(i, notice.label) for i in range(len(words)) if words[i : i + len(own)] == own]
    step = block - max(map(len, wordings.values())) + 1
    for start in range(0, max(len(words), 1), step):
        held = set(words[start : start + block])
        for notice, own in wordings.items():
            share = len(held & set(own)) / len(set(own))
            if share >= containment - 1e-9:
                labels.add(notice.label)
                score = max(score, share)
    starts = [i for i, _ in places]
    return (
        len(words), len(places), min(starts, default=None), max(starts, default=None),
        ",".join(sorted({label for _, label in places})), ",".join(sorted(labels)), round(score, 9),
    )


def test_same_as_a_plain_search(spark):
    draw = random.Random(4)
    usual = "the of a by and is any for in it wörter license version 2 cc rights all may not use this".split()
    texts = [None, "", "...", "Under the MIT License", "under the mit-license. CC BY-NC 4.0", "MIT license, under the", "İ under THE mit license"]
    for _ in range(150):
        words = draw.choices(usual, k=draw.randrange(400))
        for notice in draw.sample([*PHRASES, *NOTICES], draw.randrange(4)):
            own = notice.wording.upper().split()
            if draw.random() < 0.4:
                del own[draw.randrange(len(own))]
            at = draw.randrange(len(words) + 1)
            words[at:at] = own
        texts.append(draw.choice([" ", "\n", ", "]).join(words))
    rows = [(i // 2, text, 1) for i, text in enumerate(texts)]  # ids repeat
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_words int").repartition(3)
    found = [(r[0], *r[1:7], round(r[7], 9)) for r in find_licenses(documents).collect()]
    assert sorted(found, key=str) == sorted([(i, *plain_search(text)) for i, text, _ in rows], key=str)


def test_empty_table(spark):
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_only_ascii_letters_match_in_either_case(spark):
    texts = ["UNDER THE MIT LICENSE", "wor\N{KELVIN SIGN} LICENSE", "WORK LICENSE", "ÜBER LIZENZ", "über LIZENZ", "İn WORK license"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def found(*phrases):
        rows = find_licenses(documents, [Notice(phrase, phrase) for phrase in phrases], []).collect()
        return {row["doc_id"]: (row["n_words"], row["base_labels"]) for row in rows}

    sizes = [4, 2, 2, 2, 2, 3]
    assert found("work license") == {i: (n, "work license" if i in (2, 5) else "") for i, n in enumerate(sizes)}
    assert found("über lizenz") == {i: (n, "über lizenz" if i == 4 else "") for i, n in enumerate(sizes)}


def test_only_texts_with_a_rare_template_word_are_cut_into_blocks(spark):
    usual = "the use of this software is free " * 40
    texts = [usual, usual + "all rights reserved", None]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    licenses = find_licenses(documents, [], [Notice("reserved", "all rights reserved"), Notice("use", "use of this software")], 1.0)
    assert sorted((r["doc_id"], r["n_words"], r["labels"]) for r in licenses.collect()) == [(0, 280, "use"), (1, 283, "reserved,use"), (2, 0, "")]
    plan = licenses._jdf.queryExecution().optimizedPlan().toString()
    cut = next(line for line in plan.splitlines() if "Generate explode(sequence(" in line)
    assert "arrays_overlap" in cut
