"""Near-duplicate documents by SimHash fingerprints, found through the Golay code.

A fingerprint has 64 bits; each is the majority vote of one bit of the hashes of a text's word
shingles. Fingerprints that differ in few bits are linked, and linked documents form components.

Fingerprints within three bits of each other are found by equal keys. A fingerprint is cut into
three segments, so at least two of them differ in one bit at most. Each segment is decoded with the
binary Golay code, in which every word of 23 bits lies within three bits of exactly one codeword.
If two words differ in one bit, the nearest codeword of the one is within four bits of the other.
So for each pair of segments, a key joins the nearest codeword of one segment with each codeword
near the other: two linked fingerprints then share the key made of one's nearest codeword in the first
segment and the other's in the second. All candidates are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.near_duplicates import smallest_connected
from quarry.session import materialize, new_work_dir

#: Bits of the three segments of a fingerprint; each is read as a word of 23 bits.
SEGMENTS = (22, 21, 21)
#: Fingerprints that differ in so many bits or fewer are linked; the keys are made for this number.
MAX_DISTANCE = 3
_LENGTH, _CHECK_BITS = 23, 11
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, a generator of the binary Golay code.
_GENERATOR = 0b101011100011
_LOW_BITS = np.uint64(0x0101010101010101)


def _remainders() -> np.ndarray:
    """The remainder of each single bit of a word on division by the generator."""
    out = []
    for bit in range(_LENGTH):
        value = 1 << bit
        for high in range(_LENGTH - 1, _CHECK_BITS - 1, -1):
            if value >> high & 1:
                value ^= _GENERATOR << (high - _CHECK_BITS)
        out.append(value)
    return np.array(out, "int64")


def _near_errors() -> np.ndarray:
    """For each remainder, the patterns of at most four wrong bits that leave it, the lightest first.

    A word within two bits of a codeword has no other codeword within four; one at three bits has
    five more. A row with fewer than six patterns repeats its first.
    """
    single = _remainders()
    found: list[list[int]] = [[] for _ in range(1 << _CHECK_BITS)]
    for weight in range(5):
        for bits in combinations(range(_LENGTH), weight):
            found[int(np.bitwise_xor.reduce(single[list(bits)], initial=0))].append(sum(1 << bit for bit in bits))
    return np.array([(own + own[:1] * 6)[:6] for own in found], "int64")


class GolayDecoder:
    """The numbers of the codewords near words of 23 bits."""

    def __init__(self) -> None:
        self.single, self.errors = _remainders(), _near_errors()

    def __call__(self, words: np.ndarray) -> np.ndarray:
        """Six codeword numbers (12 bits) per word: the nearest one, then all others within four bits."""
        remainder = np.zeros(len(words), "int64")
        for bit, value in enumerate(self.single):
            remainder ^= (words >> bit & 1) * value
        return (words[:, None] ^ self.errors[remainder]) >> _CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray, decoder: GolayDecoder) -> np.ndarray:
    """Keys (below ``3 << 24``) of each fingerprint; two within three bits share at least one."""
    bits = fingerprints.view("uint64")
    near, shift = [], 0
    for width in SEGMENTS:
        near.append(decoder((bits >> np.uint64(shift) & np.uint64((1 << width) - 1)).astype("int64")))
        shift += width
    keys = []
    for number, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        keys.append(number << 24 | near[i][:, :1] << 12 | near[j])
        keys.append(number << 24 | near[i] << 12 | near[j][:, :1])
    return np.concatenate(keys, axis=1)


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of a UTF-8 text: bit by bit, whether over half of its shingles' hashes have it set.

    Only A-Z are lower-cased; words end at ASCII white space. Fewer than ``shingle_words`` words are
    one shingle; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.fromiter(map(len, words), "int64", len(words)).cumsum() + np.arange(len(words))
    starts = np.append(0, ends[:-1] + 1)
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts.tolist(), ends[last:].tolist())
    total = len(words) - last
    digests = b"".join([xxhash.xxh64_digest(joined[a:b], 42) for a, b in spans])
    hashes = np.frombuffer(digests + bytes(8 * (-total % 255)), ">u8").astype("<u8")
    # One bit of every byte at a time: 255 hashes add up within the bytes.
    sums = [(hashes >> np.uint64(bit) & _LOW_BITS).reshape(-1, 255).sum(axis=1) for bit in range(8)]
    votes = np.stack([own.view("uint8").reshape(-1, 8).sum(axis=0, dtype="int64") for own in sums], axis=1).ravel()
    return int(np.packbits(votes * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a signed number, of every row (null text: empty)."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(text, shingle_words) for text in texts], "uint64").view("int64"))

    return documents.select("doc_id", simhash(F.coalesce("text", F.lit("")).cast("binary")).alias("print"))


def spanning_links(members: np.ndarray, distance: int = MAX_DISTANCE) -> list[tuple[int, int]]:
    """Links that connect all members within ``distance`` bits of each other, directly or through others.

    Each member is compared with those not reached yet, so a group of near copies costs about one
    comparison per member, and the links are fewer than the members.
    """
    links = []
    rest = members.view("uint64")
    while len(rest) > 1:
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            own = reached.pop()
            near = np.bitwise_count(rest ^ np.uint64(own)) <= distance
            if near.any():
                new = rest[near].tolist()
                links += [(own, other) for other in new]
                reached += new
                rest = rest[~near]
    return links


def linked_fingerprints(prints: DataFrame, work: str, block: int = 1 << 14) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct fingerprints (``print``) within three bits.

    Fingerprints with an equal key are compared in one group. A group of more than ``block`` of them
    is dealt into blocks, and every two blocks are compared by a task of their own.
    """

    def add_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decoder = GolayDecoder()
        for batch in batches:
            own = batch["print"].to_numpy("int64")
            keys = np.sort(fuzzy_keys(own, decoder), axis=1)
            new = np.diff(keys, axis=1, prepend=-1) != 0
            yield pd.DataFrame({"key": keys[new].astype("int32"), "print": np.repeat(own, new.sum(axis=1))})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = [link for own in batch["own"] for link in spanning_links(np.asarray(own, "int64"))]
            yield pd.DataFrame(np.array(links, "uint64").reshape(-1, 2).view("int64"), columns=["a", "b"])

    keyed = materialize(prints.select("print").mapInPandas(add_keys, "key int, print long"), f"{work}/keys")
    large = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block)
    large = large.select("key", F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    # A key has 2 ** 24 values in each of three kinds, so even a corpus of 10 ** 11 texts has few above the block size.
    dealt = keyed.join(large, "key", "left").withColumn("own", F.pmod(F.xxhash64("print"), F.coalesce("blocks", F.lit(1))))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
    groups = dealt.groupBy("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).agg(
        F.collect_list("print").alias("own")
    )
    return groups.where(F.size("own") > 1).select("own").mapInPandas(compare, "a long, b long").distinct()


def join_with_hot_keys(rows: DataFrame, table: DataFrame, key: str, counts: DataFrame, share: float = 0.001) -> DataFrame:
    """``rows`` with the columns of ``table`` (one row per ``key``, never null) for their key.

    ``counts`` has the number ``n`` of rows per key. Keys that hold more than ``share`` of all rows, of which there
    are at most ``1 / share``, are sent to the rows; the rest is joined by a shuffle without a hot key.
    """
    total = counts.agg(F.sum("n")).first()[0] or 0
    hot = F.broadcast(counts.where(F.col("n") > max(total * share, 1)).select(key))
    often = rows.join(F.broadcast(table.join(hot, key)), key)
    return often.unionByName(rows.join(hot, key, "left_anti").join(table, key))


def simhash_components(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``documents``.

    The component is the smallest ``doc_id`` that can be reached over fingerprints within three bits of
    each other, the row's own included. A null text counts as empty; texts without words have the
    fingerprint 0 and are linked like any others. Repeated rows each give a row. A row without
    ``doc_id`` links others, but its id never names a component; a component without any id has a null
    one. An empty table gives an empty result. Only ``doc_id`` and ``text`` are read.
    """
    work = new_work_dir(documents.sparkSession, "simhash")
    printed = materialize(fingerprints(documents, shingle_words), f"{work}/fingerprints")
    distinct = printed.groupBy("print").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    distinct = materialize(distinct, f"{work}/distinct")
    links = linked_fingerprints(distinct, work)
    roots = smallest_connected(links, f"{work}/components").withColumnRenamed("node", "print")
    placed = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    components = materialize(placed.join(least, "root").select("print", "component_id"), f"{work}/of-fingerprints")
    found = join_with_hot_keys(printed, components, "print", distinct.select("print", "n"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
