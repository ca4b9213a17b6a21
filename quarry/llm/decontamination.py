"""Finding benchmark items that stand in documents, word for word or with a few edits.

By the q-gram lemma, a text of ``m`` characters and a copy of it with at most ``k`` edits share at
least ``m + 1 - q * (k + 1)`` runs of ``q`` characters, and their shifts against each other differ
by ``k`` at most. So shared runs are counted per item in bands of shifts that overlap by half; only
regions of a document that reach the bound are verified, by an alignment within the band.

The search runs twice: over characters, for slips scattered over many words, and over words, for
copies with some words exchanged, however long these are. Over characters, an item's runs don't
overlap, so that an edit changes one of them at most, and few places of a text have to be looked up.

Texts are compared in lower case, with every run of other characters than letters, digits and
underscores as one space.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.pieces import text_slices
from quarry.llm.rows import packed_rows
from quarry.session import materialize, new_work_dir

_WORDS = re.compile(r"\w+")
_SEED = np.uint64(0x9E3779B97F4A7C15)
_OUTSIDE = 2**32 - 1  # stands before and after a text, unlike any character or word


def plain(text: str) -> str:
    """Lower-case words separated by single spaces.

    Each kind of other character is replaced at once, which takes half the time of the regular expression. A text
    with very many kinds of them is left to that.
    """
    text = text.lower()
    marks = [char for char in set(text) if not (char.isalnum() or char in "_ ")]
    if len(marks) > 100:
        return " ".join(_WORDS.findall(text))
    for mark in marks:
        text = text.replace(mark, " ")
    return " ".join(text.split())


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def _binary_array(texts: Iterable[str]) -> pa.Array:
    return pa.array([text.encode("utf-8", "surrogatepass") for text in texts], pa.large_binary())


def qgram_hashes(codes: np.ndarray, q: int) -> np.ndarray:
    """A hash of each run of ``q`` codes, ``q`` a power of two."""
    if len(codes) < q:
        return np.empty(0, "uint64")
    mixed, width = codes.astype("uint64"), 1
    while width < q:
        mixed = mixed[:-width] * np.uint64(0x100000001B3 ** width % 2**64) + mixed[width:]
        width *= 2
    return (mixed ^ (mixed >> np.uint64(31))) * _SEED


def phrase_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words."""
    mixed = np.zeros(max(len(codes) - length + 1, 0), "uint64")
    for i in range(length):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _SEED + codes[i : i + len(mixed)]
    return mixed


def fewest_edits(item: np.ndarray, text: np.ndarray, low: int, high: int, budget: int) -> tuple[int, int] | None:
    """Fewest edits that turn ``item`` into a part of ``text``, and where that part ends; None beyond ``budget``.

    Only shifts of the text against the item from ``low`` to ``high`` are tried, so the work for each code of
    the item is the width of this band.
    """
    around = np.full(len(item) + high - low, _OUTSIDE, "uint32")
    inside = text[max(low, 0) : max(low + len(around), 0)]
    around[max(-low, 0) : max(-low, 0) + len(inside)] = inside
    shifts = np.arange(high - low + 1)
    row = np.zeros(len(shifts), "int64")
    for i, code in enumerate(item):
        changed = row + (around[i : i + len(row)] != code)
        changed[:-1] = np.minimum(changed[:-1], row[1:] + 1)
        row = np.minimum.accumulate(changed - shifts) + shifts
        if i % 16 == 15 and row.min() > budget:
            return None
    best = int(row.argmin())
    return (int(row[best]), min(max(low + len(item) + best, 0), len(text))) if row[best] <= budget else None


class ItemIndex:
    """Every ``step``-th q-gram of a block of benchmark items, each given as the codes of its characters or words.

    ``step`` divides ``q``. An edit changes at most ``q / step`` of these q-grams.
    """

    def __init__(self, items: list[np.ndarray], q: int, edit_share: float, step: int = 1):
        self.q, self.step = q, step
        self.codes = items
        lengths = np.array([len(codes) for codes in self.codes], "int64")
        self.budgets = np.floor(lengths * edit_share).astype("int64")
        # A short item can't afford its share of edits: it is allowed as many as leave a shared q-gram.
        self.budgets = np.maximum(np.minimum(self.budgets, lengths // q - 1), 0)
        self.needed = np.maximum((lengths - q) // step + 1 - self.budgets * (q // step), 1)
        self.widths = np.maximum(self.budgets + 1, 8)  # of the bands of shifts
        grams = [qgram_hashes(codes, q)[::step] for codes in self.codes]
        flat = np.concatenate([*grams, np.empty(0, "uint64")])
        order = np.argsort(flat, kind="stable")
        self.item = np.repeat(np.arange(len(items)), [len(g) for g in grams])[order]
        places = [np.arange(len(g)) * step for g in grams]
        self.place = np.concatenate([*places, np.empty(0, "int64")]).astype("int64")[order]
        self.grams, self.first, self.times = np.unique(flat[order], return_index=True, return_counts=True)
        bits = min(len(self.grams).bit_length() + 6, 24)  # a small table stays in the processor's cache
        self.shift = np.uint64(64 - bits)
        self.present = np.zeros(1 << bits, bool)
        self.present[self.grams >> self.shift] = True

    def regions(self, codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Items with enough shared q-grams in a band of shifts: the item, the lowest and the highest shift of a copy."""
        hashes = qgram_hashes(codes, self.q)
        at = np.flatnonzero(self.present[(hashes >> self.shift).view("int64")])
        found = np.searchsorted(self.grams, hashes[at]).clip(max=max(len(self.grams) - 1, 0))
        same = self.grams[found] == hashes[at] if len(self.grams) else np.zeros(0, bool)
        at, found = at[same], found[same]
        times = self.times[found]
        ends = times.cumsum()
        postings = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[found] - ends + times, times)
        item, place = self.item[postings], self.place[postings]
        longest = max(map(len, self.codes), default=0)
        n_bands = (len(codes) + longest) // 8 + 2
        key = item * n_bands + (np.repeat(at, times) - place + longest) // self.widths[item]
        bands, counts = np.unique(key, return_counts=True)
        # A band and the next one together hold every run of neighbouring shifts as wide as a band.
        follows = np.zeros(len(bands), "int64")
        if len(bands) > 1:
            follows[:-1] = np.where(bands[1:] == bands[:-1] + 1, counts[1:], 0)
        item, band = np.divmod(bands, n_bands)
        enough = counts + follows >= self.needed[item]
        for i, own in zip(item[enough].tolist(), band[enough].tolist()):
            width, budget = int(self.widths[i]), int(self.budgets[i])
            start = own * width - longest
            yield i, start - budget, start + 2 * width + budget

    def regions_by_text(self, codes: np.ndarray, lengths: list[int]) -> dict[int, list[tuple[int, int, int]]]:
        """The same for each of several texts of these ``lengths``, joined in ``codes`` with gaps of ``q``."""
        starts = np.cumsum([0, *(length + self.q for length in lengths)])
        found: dict[int, list[tuple[int, int, int]]] = {}
        for i, low, high in self.regions(codes):
            first, last = np.searchsorted(starts, [low, high + len(self.codes[i])], "right") - 1
            for k in range(max(first, 0), min(last, len(lengths) - 1) + 1):
                found.setdefault(k, []).append((i, low - int(starts[k]), high - int(starts[k])))
        return found

    def fewest_edits(self, i: int, codes: np.ndarray, low: int, high: int) -> tuple[int, int] | None:
        """``fewest_edits`` of an item within its budget, without an alignment if the text there lacks too many q-grams.

        Counts in bands can be too high, as a q-gram that stands several times in the text counts each time.
        """
        item, budget = self.codes[i], int(self.budgets[i])
        around = codes[max(low, 0) : max(high + len(item), 0)]
        own = qgram_hashes(item, self.q)[:: self.step]
        missing = set(own.tolist()).difference(qgram_hashes(around, self.q).tolist())
        return fewest_edits(item, codes, low, high, budget) if len(missing) <= budget * self.q // self.step else None


class ItemSearch:
    """Seeks a block of benchmark items in plain texts, by their characters and by their words.

    Items with fewer than ``min_chars`` characters are sought unchanged, as whole words.
    """

    def __init__(self, items: list[tuple[int, str]], q: int, edit_share: float, word_share: float, min_chars: int):
        self.numbers = {word: n for n, word in enumerate(sorted({word for _, text in items for word in text.split()}), 1)}
        self.vocabulary = _binary_array(self.numbers)
        self.phrases: dict[int, dict[int, list[int]]] = {}  # ids by number of words and hash
        for item_id, text in items:
            if len(text) < min_chars:
                codes = self._word_codes(text.split())
                same_length = self.phrases.setdefault(len(codes), {})
                same_length.setdefault(int(phrase_hashes(codes, len(codes))[0]), []).append(item_id)
        items = [(item_id, text) for item_id, text in items if len(text) >= min_chars]
        self.ids, self.texts = [item_id for item_id, _ in items], [text for _, text in items]
        self.by_char = ItemIndex([_codes(text) for _, text in items], q, edit_share, step=q)
        self.by_word = ItemIndex([self._word_codes(text.split()) for _, text in items], 2, word_share)

    def _word_codes(self, words: list[str]) -> np.ndarray:
        """The number of each word; 0 for those in no item."""
        return np.fromiter(map(self.numbers.get, words, repeat(0)), "uint32", len(words))

    def _joined_word_codes(self, texts: list[str]) -> np.ndarray:
        """The same for all words of plain texts, with a gap of empty words behind each text."""
        gap = " " * self.by_word.q
        joined = "".join(f"{text} {gap}" if text else gap for text in texts)
        words = pc.split_pattern(_binary_array([joined]), " ").flatten()
        return (pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy() + 1).astype("uint32")

    def __call__(self, texts: list[str]) -> Iterator[tuple[int, int, int, int]]:
        """The text's place in ``texts``, the item's id, the fewest edits of a copy and where it ends."""
        joined = _codes(("\n" * self.by_char.q).join(texts))
        char_regions = self.by_char.regions_by_text(joined, [len(text) for text in texts])
        joined = self._joined_word_codes(texts)
        lengths = [text.count(" ") + bool(text) for text in texts]
        word_regions = self.by_word.regions_by_text(joined, lengths)
        for k in sorted(char_regions.keys() | word_regions.keys()):
            best = self._edited(texts[k], char_regions.get(k, []))
            best |= self._reworded(texts[k].split(), [region for region in word_regions.get(k, []) if region[0] not in best])
            for i, (edits, end) in best.items():
                yield k, self.ids[i], edits, end
        yield from self._unchanged(texts, joined, lengths)

    def _unchanged(
        self, texts: list[str], joined: np.ndarray, lengths: list[int]
    ) -> Iterator[tuple[int, int, int, int]]:
        """The first place of each short item in each text; ``lengths`` are the texts' numbers of words."""
        starts = np.cumsum([0, *(length + self.by_word.q for length in lengths)])
        for length, ids in self.phrases.items():
            hashes = phrase_hashes(joined, length)
            at = np.flatnonzero(np.isin(hashes, np.array(list(ids), "uint64")))
            own = np.searchsorted(starts, at, "right") - 1
            _, first = np.unique(np.stack([own.astype("uint64"), hashes[at]]), axis=1, return_index=True)
            for place, k in zip(at[first].tolist(), own[first].tolist()):
                end = place - int(starts[k]) + length
                for item_id in ids[int(hashes[place])]:
                    yield k, item_id, 0, sum(map(len, texts[k].split()[:end])) + end - 1

    def _edited(self, text: str, regions: list[tuple[int, int, int]]) -> dict[int, tuple[int, int]]:
        """Per item, the fewest edits of a copy and where it ends, if the budget of characters allows them.

        Only items that don't stand in the text word for word are aligned.
        """
        codes, best = _codes(text), {}
        for i in {i for i, *_ in regions}:
            if (start := text.find(self.texts[i])) >= 0:
                best[i] = (0, start + len(self.texts[i]))
        for i, low, high in regions:
            if best.get(i, (1,))[0] > 0 and (found := self.by_char.fewest_edits(i, codes, low, high)):
                best[i] = min(best.get(i, (np.inf, 0)), found)
        return best

    def _reworded(self, words: list[str], regions: list[tuple[int, int, int]]) -> dict[int, tuple[int, int]]:
        """The same for copies whose changed words are within the budget of words."""
        codes, best = self._word_codes(words) if regions else None, {}
        for i, low, high in regions:
            if found := self.by_word.fewest_edits(i, codes, low, high):
                item, budget, end = self.by_word.codes[i], int(self.by_word.budgets[i]), found[1]
                # Read backwards from its end, the copy ends where it starts.
                _, length = fewest_edits(item[::-1], codes[:end][::-1], -budget, budget, len(item))
                start, first = end - length, max(end - length - budget, 0)
                around, at = _codes(" ".join(words[first : end + budget])), sum(map(len, words[first:start])) + start - first
                edits, end = self._edits_of_copy(self.by_char.codes[i], around, at)
                best[i] = min(best.get(i, (np.inf, 0)), (edits, sum(map(len, words[:first])) + first + end))
        return best

    def _edits_of_copy(self, item: np.ndarray, text: np.ndarray, start: int) -> tuple[int, int]:
        """Edits between ``item`` and its copy near ``start``, in a band that doubles until it holds them."""
        width = 32
        while not (found := fewest_edits(item, text, start - width, start + width, width)):
            width *= 2
        return found


def _item_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items as plain text, in lists of about ``block_chars`` characters."""
    block, size = [], 0
    for row in benchmark.where(F.length("text") > 0).select("item_id", "text").toLocalIterator():
        text = plain(row["text"])
        if text:
            block.append((row["item_id"], text))
            size += len(text)
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_benchmark_leaks(
    documents: DataFrame, benchmark: DataFrame, edit_share: float = 0.08, q: int = 8, min_chars: int = 40,
    block_chars: int = 4_000_000, word_share: float = 0.2,
) -> DataFrame:
    """Every benchmark item that a document holds with few edits.

    These are edits to at most ``edit_share`` of its characters, or any number of them within at most
    ``word_share`` of its words, added and missing words included.

    Returns ``doc_id``, ``item_id``, ``edits`` and ``end_char``, where the copy ends in the document's
    plain text; one row per document and item. The benchmark is a stated set of queries: its items go
    to the executors in blocks of ``block_chars`` characters, and each block is sought in all
    documents. Items with fewer than ``min_chars`` characters say too little to allow edits: they count
    where they stand unchanged, as whole words. Null items are left out; documents without text match nothing. Repeated rows each give their rows.
    """
    spark = documents.sparkSession
    schema = "doc_id long, item_id long, edits int, end_char int"
    leaks = spark.createDataFrame([], schema)
    for items in _item_blocks(benchmark, block_chars):
        sent = spark.sparkContext.broadcast((items, q, edit_share, word_share, min_chars))
        leaks = leaks.union(documents.select("doc_id", "text").mapInPandas(_seeker(sent), schema))
    return leaks


def _seeker(sent):
    """A function for ``mapInPandas`` that seeks the broadcast items in texts."""

    def seek(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        search = ItemSearch(*sent.value)
        for batch in batches:
            doc_ids = batch["doc_id"].astype("Int64")
            rows, done = [], 0
            for texts in text_slices(batch["text"], 1_000_000):
                rows += [(done + k, *found) for k, *found in search([plain(text) for text in texts])]
                done += len(texts)
            found = pd.DataFrame(rows, columns=["row", "item_id", "edits", "end_char"])
            found.insert(0, "doc_id", doc_ids.iloc[found["row"].astype("int64")].array)
            yield found.drop(columns="row")

    return seek


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Rows with one ``doc_id`` are one document and go together; a row without ``doc_id`` is judged
    alone. ``options`` are those of ``find_benchmark_leaks``.
    """
    keyed = packed_rows(documents, "decontamination")
    leaks = find_benchmark_leaks(keyed.select(F.col("row_key").alias("doc_id"), "row.text"), benchmark, **options)
    leaked = keyed.select("row_key", F.col("row.doc_id").alias("leaked_id")).join(
        leaks.select(F.col("doc_id").alias("row_key")).distinct(), "row_key"
    )
    leaked = materialize(leaked, f"{new_work_dir(documents.sparkSession, 'decontamination')}/leaked")
    clean = keyed.join(leaked.select("row_key"), "row_key", "left_anti")
    ids = leaked.select("leaked_id").distinct()
    return clean.join(ids, F.col("row.doc_id") == F.col("leaked_id"), "left_anti").select("row.*")
