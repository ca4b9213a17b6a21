"""Near-duplicate documents by consistent weighted sampling of TF-IDF shingles.

Texts are compared as sets of five-word shingles, weighted by frequency in the text and rarity in
the corpus. A document's samples agree with another's as often as the two are similar, so
documents with equal bands of samples are candidates. Each candidate pair is verified by its exact
weighted Jaccard similarity, and linked documents form classes.

Texts with the same words are collapsed first and compared once. Within a band, all texts are
compared with one pivot, so a large group of copies costs one comparison per copy. A text that
isn't linked to the pivot may still be linked to others of the band. One minus the similarity is a
metric, so that is impossible when the two texts' similarities to the pivot differ by more than the
permitted distance. Small sketches of the texts, compared block by block, rule out most other
pairs. The same task verifies what remains, skips pairs that are connected already, and returns only
links that connect texts, so a large group gives about as many links as it has texts. Only pairs with a
text too long to travel with its sketch are verified later, like the first pairs.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.pieces import Remembered, text_slices
from quarry.llm.rows import packed_rows
from quarry.session import materialize, new_work_dir

_WORDS = re.compile(r"\w+")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FINISH = np.uint64(0xD6E8FEB86659FD93)
_IDF_BITS = 18
_TABLE_BITS = 16
_SLOTS = 512
#: Texts of up to so many distinct shingles have all of them in their signature.
_WHOLE = 2048
#: Slot weights are kept to within 4%, from 0.5 to 10 ** 8: a text can repeat a passage any number of times.
_WEIGHT_STEP = np.log(1.08)
_SLOT_WEIGHTS = np.append(0, 0.5 * np.exp(_WEIGHT_STEP * np.arange(255))).astype("float32")


def _hash_word(word: str) -> int:
    data = word.encode("utf-8", "surrogatepass")
    return zlib.crc32(data) << 32 | zlib.crc32(data, 0x5BD1E995)


def word_hashes(texts: list[str], known: Remembered | None = None) -> Iterator[np.ndarray]:
    """The hashed words of each text, in lower case and without punctuation.

    Tasks that hash many texts pass the same ``known``, a ``Remembered(_hash_word)``, each time.
    """
    known = Remembered(_hash_word) if known is None else known
    known.trim()
    words = [_WORDS.findall(text.lower()) for text in texts]
    flat = np.fromiter(map(known.__getitem__, chain.from_iterable(words)), "uint64", sum(map(len, words)))
    return iter(np.split(flat, np.cumsum([len(own) for own in words])[:-1]))


def shingles(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed runs of ``length`` words and their counts; a shorter text is one run."""
    runs = max(len(words) - length + 1, min(len(words), 1))
    mixed = np.zeros(runs, "uint64")
    for i in range(min(length, len(words))):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _MULTIPLIER + words[i : i + runs]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _FINISH
    return np.unique(mixed ^ (mixed >> np.uint64(32)), return_counts=True)


def _idf_slot(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - _IDF_BITS)).astype("int64")


def inverse_frequencies(documents: DataFrame, length: int) -> np.ndarray:
    """Logarithmic inverse document frequencies of hashed shingles, over all documents.

    Shingles share ``2 ** 18`` slots, so the table has a fixed size for any corpus. Each task adds
    up its own slots before the shuffle.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, n, known = np.zeros(1 << _IDF_BITS, "int64"), 0, Remembered(_hash_word)
        for batch in batches:
            for texts in text_slices(batch["text"]):
                slots = [_idf_slot(shingles(words, length)[0]) for words in word_hashes(texts, known)]
                seen += np.bincount(np.concatenate(slots), minlength=len(seen))
                n += len(texts)
        used = np.flatnonzero(seen)
        yield pd.DataFrame({"slot": np.append(used, -1), "n": np.append(seen[used], n)})

    counts = documents.select("text").mapInPandas(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    total = int(found.loc[found["slot"] < 0, "n"].sum())
    seen = np.ones(1 << _IDF_BITS)
    own = found[found["slot"] >= 0]
    seen[own["slot"]] = own["n"]
    return np.log1p(max(total, 1) / np.minimum(seen, max(total, 1))).astype("float32")


class WeightedSampler:
    """Consistent samples of weighted sets: two sets give the same sample with their weighted Jaccard similarity.

    For each sample a shingle draws two gamma variates and a uniform one from fixed tables, by its
    hash, and quantises the logarithm of its weight with them; the smallest resulting value wins.
    """

    def __init__(self, samples: int, seed: int = 5):
        draw = np.random.default_rng(seed)
        size = 1 << _TABLE_BITS
        self.step = draw.gamma(2, 1, size).astype("float32")
        self.log_c = np.log(draw.gamma(2, 1, size)).astype("float32")
        self.offset = draw.random(size, "float32")
        self.keys = draw.integers(1 << 62, 1 << 63, samples, "uint64")[:, None] | np.uint64(1)

    def __call__(self, found: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """A 64-bit value per sample."""
        best, value = np.full(len(self.keys), np.inf, "float32"), np.zeros(len(self.keys), "uint64")
        rows, mask = np.arange(len(self.keys)), np.uint64((1 << _TABLE_BITS) - 1)
        logs = np.log(weights).astype("float32")
        for start in range(0, len(found), 4096):
            part = slice(start, start + 4096)
            drawn = found[part] * self.keys
            step = self.step[drawn >> np.uint64(48)]
            offset = self.offset[(drawn >> np.uint64(32)) & mask]
            level = np.floor(logs[part] / step + offset)
            cost = self.log_c[(drawn >> np.uint64(16)) & mask] - step * (level - offset + 1)
            least = cost.argmin(axis=1)
            better = cost[rows, least] < best
            best = np.where(better, cost[rows, least], best)
            chosen = found[part][least] + level[rows, least].astype("int64").astype("uint64") * _MULTIPLIER
            value = np.where(better, chosen, value)
        return value


def band_keys(samples: np.ndarray, bands: int) -> np.ndarray:
    """One signed 64-bit key per band of consecutive samples."""
    keys = np.arange(bands, dtype="uint64")
    for column in samples.reshape(bands, -1).T:
        keys = (keys ^ (keys >> np.uint64(29))) * _MULTIPLIER + column
    return (keys * _FINISH).view("int64")


def slot_sketch(found: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each of 512 slots one byte of a random shingle in it, drawn by weight (0: none), then one of its weight,
    a place in ``_SLOT_WEIGHTS``.

    The share of slots with equal shingles, counted by weight, estimates the similarity of two texts
    with a standard error of at most 0.018 at 0.8.
    """
    sketch = np.zeros((2, _SLOTS), "uint8")
    if len(found):
        slots, starts = np.unique(found // np.uint64((1 << 64) // _SLOTS), return_index=True)
        sizes = np.diff(np.append(starts, len(found)))
        mixed = (found ^ (found >> np.uint64(31))) * _MULTIPLIER
        clock = -np.log(((mixed >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / weights
        first = np.minimum.reduceat(clock, starts)
        drawn = np.zeros(len(found), "uint64")
        drawn[clock == np.repeat(first, sizes)] = 1
        drawn *= (mixed * _FINISH >> np.uint64(40)) % np.uint64(255) + np.uint64(1)
        sketch[0, slots.astype("int64")] = np.maximum.reduceat(drawn, starts)
        sketch[1, slots.astype("int64")] = np.clip(
            np.rint(np.log(2 * np.add.reduceat(weights, starts, dtype="float64")) / _WEIGHT_STEP) + 1, 1, 255
        )
    return sketch


def _weigh(words: np.ndarray, length: int, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, counts = shingles(words, length)
    return found, counts * idf[_idf_slot(found)]


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the smaller over sum of the larger weights of two sets of sorted shingles."""
    _, at, bt = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][at], b[1][bt]).sum(dtype="float64")
    return float(shared / (a[1].sum(dtype="float64") + b[1].sum(dtype="float64") - shared))


def sketch_documents(documents: DataFrame, idf: np.ndarray, length: int, bands: int, rows: int) -> DataFrame:
    """``doc_id``, a digest of its ``words`` and the keys of its ``bands``, for every text with words."""
    sent = documents.sparkSession.sparkContext.broadcast(idf)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sampler, known = WeightedSampler(bands * rows), Remembered(_hash_word)
        for batch in batches:
            ids, words, keys = [], [], []
            doc_ids = iter(batch["doc_id"])
            for texts in text_slices(batch["text"]):
                for own in word_hashes(texts, known):
                    doc_id = next(doc_ids)
                    if len(own):
                        ids.append(doc_id)
                        words.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                        keys.append(band_keys(sampler(*_weigh(own, length, sent.value)), bands))
            yield pd.DataFrame({"doc_id": np.array(ids, "int64"), "words": words, "bands": keys})

    known = documents.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    return known.mapInPandas(sketch, "doc_id long, words binary, bands array<long>")


def pair_similarities(pairs: DataFrame, texts: DataFrame, idf: np.ndarray, length: int) -> DataFrame:
    """The weighted Jaccard ``similarity`` of the texts of ``a`` and ``b`` for ``pairs`` (``a``, ``b``, ``part``).

    A text with many partners goes to one task for each ``part`` of them.
    """
    sent = pairs.sparkSession.sparkContext.broadcast(idf)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, first, known = None, None, Remembered(_hash_word)
        for batch in batches:
            similarities = []
            for a, text_a, text_b in zip(batch["a"], batch["text_a"], batch["text_b"]):
                if a != last:
                    last, first = a, _weigh(next(word_hashes([text_a], known)), length, sent.value)
                similarities.append(weighted_jaccard(first, _weigh(next(word_hashes([text_b], known)), length, sent.value)))
            yield batch[["a", "b"]].assign(similarity=np.array(similarities, "float64"))

    a = pairs.select("a", "part").distinct().join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(b, "b").join(a, ["a", "part"]).select("a", "b", "text_a", "text_b").mapInPandas(
        compare, "a long, b long, similarity double"
    )


def signatures(texts: DataFrame, sketches: DataFrame, idf: np.ndarray, length: int) -> DataFrame:
    """``doc`` and ``signature``: the keys of its bands, its slot sketch and, unless they are too many, its
    shingles and their weights, as bytes.
    """
    sent = texts.sparkSession.sparkContext.broadcast(idf)

    @F.pandas_udf("binary")
    def sign(texts: pd.Series, bands: pd.Series) -> pd.Series:
        known, signed = Remembered(_hash_word), []
        for text, keys in zip(texts, bands):
            own = _weigh(next(word_hashes([text], known)), length, sent.value)
            whole = own if len(own[0]) <= _WHOLE else ()
            signed.append(b"".join(part.tobytes() for part in (np.asarray(keys, "int64"), slot_sketch(*own), *whole)))
        return pd.Series(signed, dtype="object")

    return texts.join(sketches.select("doc_id", "bands").dropDuplicates(["doc_id"]), "doc_id").select(
        F.col("doc_id").alias("doc"), sign("text", "bands").alias("signature")
    )


def _root(parents: dict, node):
    """The node that stands for all nodes connected to ``node``."""
    while (above := parents.get(node, node)) != node:
        parents[node] = parents.get(above, above)
        node = above
    return node


def likely_pairs(known: DataFrame, similarity: float, bands: int, margin: float = 0.1, block: int = 512) -> DataFrame:
    """Pairs ``a``, ``b`` of a band that connect texts which the band's pivot doesn't link, with the ``part`` of ``b``.

    ``known`` has a row per ``band`` and ``doc`` with its ``similarity`` to the pivot, its ``signature``, and the
    number ``n`` of documents in the band. Bands are cut into blocks of about ``block`` documents, and
    every block of unlinked documents meets every block of the band; four blocks of the former share a
    task. Pairs whose sketches agree less than ``similarity - margin``, over five standard errors, are left out.

    If both signatures hold all shingles, the pair is verified at once, and a link has its ``similarity``. Otherwise that is
    null, and the pair has yet to be verified. Pairs that links of the same task connect already are left out.
    """
    head = 8 * bands + 2 * _SLOTS

    def unpack(signed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list]:
        rows = np.frombuffer(b"".join(own[:head] for own in signed), "uint8").reshape(len(signed), -1)
        keys = np.ascontiguousarray(rows[:, : 8 * bands]).view("int64")
        sets = [np.frombuffer(own, "uint64", offset=head) if len(own) > head else None for own in signed]
        sets = [None if own is None else (own[: len(own) // 2], own[len(own) // 2 :].view("float64")) for own in sets]
        return keys, rows[:, 8 * bands : 8 * bands + _SLOTS], _SLOT_WEIGHTS[rows[:, 8 * bands + _SLOTS :]], sets

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parents: dict = {}
        for batch in batches:
            for row in batch.itertuples(index=False):
                a, b = (np.asarray(docs, "int64") for docs in (row.a_docs, row.b_docs))
                to_a, to_b = np.asarray(row.a_similarities), np.asarray(row.b_similarities)
                a_keys, a_drawn, a_weights, a_sets = unpack(row.a_signatures)
                b_keys, b_drawn, b_weights, b_sets = unpack(row.b_signatures)
                for doc in b[to_b >= similarity].tolist():  # the pivot connects them
                    parents[_root(parents, doc)] = _root(parents, ("pivot", row.band))
                found = []
                for i, doc in enumerate(a.tolist()):
                    weights = np.maximum(a_weights[i], b_weights)
                    same = (weights * ((a_drawn[i] == b_drawn) & (b_drawn > 0))).sum(axis=1) / weights.sum(axis=1)
                    fits = (same >= similarity - margin) & (np.abs(to_a[i] - to_b) <= 1 - similarity + 1e-9)
                    at = np.flatnonzero(fits & (b != doc) & ((to_b >= similarity) | (doc < b)))
                    shared = a_keys[i] == b_keys[at]
                    at = at[a_keys[i][shared.argmax(axis=1)] == row.band]  # only in the first band they share
                    for j in at[np.argsort(-same[at])].tolist():
                        other = int(b[j])
                        mine, its = _root(parents, doc), _root(parents, other)
                        if mine == its:
                            continue
                        if a_sets[i] is None or b_sets[j] is None:
                            found.append((doc, other, row.b_part, None))
                        elif (exact := weighted_jaccard(a_sets[i], b_sets[j])) >= similarity:
                            parents[mine] = its
                            found.append((doc, other, row.b_part, exact))
                yield pd.DataFrame(found, columns=["a", "b", "part", "similarity"]).astype({"similarity": "float64"})

    def blocks(rows: DataFrame, side: str) -> DataFrame:
        own = rows.groupBy("band", "n", _part("doc", block).alias("part")).agg(
            F.collect_list(F.struct("doc", "similarity", "signature")).alias("own")
        )
        return own.select(
            "band", "n", F.col("part").alias(f"{side}_part"), F.col("own.doc").alias(f"{side}_docs"),
            F.col("own.similarity").alias(f"{side}_similarities"), F.col("own.signature").alias(f"{side}_signatures"),
        )

    tasks = F.ceil(F.col("n") / (4 * block))
    apart = blocks(known.where(F.col("similarity") < similarity), "a").withColumn("task", F.pmod("a_part", tasks)).drop("n", "a_part")
    whole = blocks(known, "b").withColumn("task", F.explode(F.sequence(F.lit(0).cast("long"), tasks - 1))).drop("n")
    return apart.join(whole, ["band", "task"]).mapInPandas(compare, "a long, b long, part long, similarity double")


def _part(doc: str, size: int) -> Column:
    """The part of a document of a band, for parts of about ``size`` of its ``n`` documents."""
    return F.pmod(F.xxhash64(doc), F.ceil(F.col("n") / size))


def smallest_connected(links: DataFrame, work: str) -> DataFrame:
    """``node`` and the smallest node connected to it (``root``), for every node of ``links`` (``a``, ``b``).

    Every round links each node's neighbours to the smallest among them, first the larger ones,
    then the smaller ones, until only stars are left. Rounds are written to ``work``, so a lost
    executor costs no more than one of them.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), f"{work}/0"
    )
    state, step = None, 0
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        edges = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        lower = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = lower.union(least).distinct()
        step += 1
        edges = materialize(edges, f"{work}/{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now


def near_duplicate_classes(
    documents: DataFrame, similarity: float = 0.8, shingle_words: int = 5, bands: int = 14, rows: int = 4
) -> DataFrame:
    """``doc_id`` and ``class_id`` of every document: the smallest id among the documents it is linked to.

    Documents are linked when the weighted Jaccard similarity of their shingles is ``similarity`` or
    more, directly or through others. At a similarity of 0.8 a pair shares a band with a
    probability of 0.999. Texts of fewer than ``shingle_words`` words are one shingle. A null text,
    or one without words, is in a class of its own, and so is a row without ``doc_id``. Repeated rows
    each give a row of the same class; other columns are ignored.
    """
    spark = documents.sparkSession
    work = new_work_dir(spark, "near-duplicates")
    idf = inverse_frequencies(documents, shingle_words)
    sketches = materialize(sketch_documents(documents, idf, shingle_words, bands, rows), f"{work}/sketches")

    # Texts with the same words have the same bands, so any of them stands for all.
    texts = sketches.groupBy("words").agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands"))
    banded = texts.select(F.col("first").alias("doc"), F.explode("bands").alias("band"))
    pivots = banded.groupBy("band").agg(F.min("doc").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    members = materialize(
        banded.join(pivots, "band").where("doc <> pivot").select("band", "pivot", "doc", "n"), f"{work}/members"
    )

    involved = members.select("doc").union(members.select("pivot")).distinct().withColumnRenamed("doc", "_doc")
    own = documents.select("doc_id", "text").join(involved, F.col("doc_id") == F.col("_doc")).drop("_doc")
    own = materialize(own.dropDuplicates(["doc_id"]), f"{work}/texts")

    first = members.groupBy(F.col("pivot").alias("a"), F.col("doc").alias("b")).agg(F.max(_part("doc", 512)).alias("part"))
    compared = materialize(pair_similarities(first, own, idf, shingle_words), f"{work}/pivot-pairs")

    # A band of two texts is settled by its only pair.
    known = members.where("n > 2").join(compared, (F.col("pivot") == F.col("a")) & (F.col("doc") == F.col("b")))
    unsettled = known.where(F.col("similarity") < similarity).select("band").distinct()
    known = materialize(known.join(unsettled, "band").select("band", "doc", "similarity", "n"), f"{work}/unsettled")
    unsigned = own.join(known.select(F.col("doc").alias("doc_id")).distinct(), "doc_id")
    signed = materialize(signatures(unsigned, sketches, idf, shingle_words), f"{work}/signatures")
    second = materialize(likely_pairs(known.join(signed, "doc"), similarity, bands), f"{work}/likely-pairs")
    unverified = second.where("similarity is null").select("a", "b", "part")
    rest = materialize(pair_similarities(unverified, own, idf, shingle_words), f"{work}/other-pairs")

    verified = second.where("similarity is not null").select("a", "b", "similarity")
    links = compared.union(verified).union(rest).where(F.col("similarity") >= similarity).select("a", "b")
    links = links.union(_links_of_repeated_ids(sketches, texts))
    roots = smallest_connected(links, f"{work}/classes")
    classes = texts.join(roots, F.col("first") == F.col("node"), "left").select("words", F.coalesce("root", "first").alias("class_id"))
    found = _classes_of_copies(sketches, classes).withColumnRenamed("doc_id", "node")
    return documents.select("doc_id").join(found, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")
    )


def _links_of_repeated_ids(sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between the texts of an id that has several."""
    several = sketches.groupBy("doc_id").agg(F.min("words").alias("w"), F.max("words").alias("v")).where("w <> v").select("doc_id")
    own = sketches.select("doc_id", "words").join(several, "doc_id").join(texts.select("words", "first"), "words")
    return own.select(F.col("first").alias("a"), F.col("doc_id").alias("b"))


def _classes_of_copies(sketches: DataFrame, classes: DataFrame, parts: int = 64) -> DataFrame:
    """``doc_id`` and the ``class_id`` of its text; the copies of a text are joined in ``parts`` tasks."""
    copies = sketches.select("doc_id", "words", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("part"))
    spread = copies.select("words", "part").distinct().join(classes, "words")
    return copies.join(spread, ["words", "part"]).groupBy("doc_id").agg(F.min("class_id").alias("class_id"))


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """One row of each class, the one with the smallest ``doc_id``; all columns are kept.

    Rows are told apart by a key of their own, so repeated rows and rows without ``doc_id`` are
    compared like all others. Only the keys to be removed are joined. ``options`` are those of
    ``near_duplicate_classes``.
    """
    keyed = packed_rows(documents, "single-documents")
    classes = near_duplicate_classes(keyed.select(F.col("row_key").alias("doc_id"), "row.text"), **options)
    classes = classes.select(F.col("doc_id").alias("_row"), "class_id")
    shared = classes.where("_row <> class_id")
    members = shared.union(shared.select(F.col("class_id").alias("_row"), "class_id").distinct())
    members = materialize(
        keyed.select("row_key", "row.doc_id").join(members, F.col("row_key") == F.col("_row"))
        .select("class_id", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key").alias("place")),
        f"{new_work_dir(documents.sparkSession, 'single-documents')}/members",
    )
    kept = members.groupBy("class_id").agg(F.min("place").alias("place")).select(F.col("place.row_key").alias("_kept"))
    removed = members.select(F.col("place.row_key").alias("_row")).join(kept, F.col("_row") == F.col("_kept"), "left_anti")
    return keyed.join(removed, F.col("row_key") == F.col("_row"), "left_anti").select("row.*")
