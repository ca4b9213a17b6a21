"""Finding license notices in documents by an exact set-similarity join.

Texts are cut into overlapping blocks of words and joined to notice templates. A block meets a
template when it contains at least a given share of the template's distinct words. Only pairs
that can reach this overlap are compared:

- Tokens are ordered by their frequency in the whole corpus, rarest first. Sets that share ``o``
  tokens share one within all but their last ``o - 1`` tokens, so only these prefixes are joined.
- A block with fewer than ``o`` template words can't meet the template (length filter).
- The tokens left behind the shared one bound what can still be shared (positional filter).
- The first shared token lies in a template's prefix, so only texts and blocks that hold one of these
  rare words are compared at all.

Words that occur in no template can't count, so they are left out of the blocks' token sets.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Listed one by one, as Java looks a character up in a list at once but compares it with one range after the other.
_SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
_WORD = f"[^{_SEPARATORS}]+"


class Notice(NamedTuple):
    """A license label and a wording that stands for it."""

    label: str
    wording: str


#: Phrases that prove a license when their words stand next to each other.
PHRASES = (
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
)

#: Usual notices, found also when words are missing, added or moved.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Notice("apache-2", "you may not use this file except in compliance with the apache license"),
    Notice("cc-by-nc", "creative commons attribution noncommercial license"),
    Notice("cc-by", "creative commons attribution 4.0 international license"),
    Notice("gpl-3", "licensed under the gnu general public license version 3"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("all-rights-reserved", "all rights reserved"),
)


def words(text: Column | str, any_lower: bool = False) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case (null: none).

    With ``any_lower``, non-ASCII letters may change too, which takes far less time. Words become ASCII words in
    either case or in neither: the Kelvin sign, which alone has an ASCII lower case, is replaced before.
    """
    text = F.coalesce(text, F.lit(""))
    if any_lower:
        lowered = F.lower(F.replace(text, F.lit("\N{KELVIN SIGN}"), F.lit("\N{ANGSTROM SIGN}")))
    else:
        lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(_WORD), F.lit(0))


def _literal(values: Sequence[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def find_licenses(
    documents: DataFrame, phrases: Sequence[Notice] = PHRASES, notices: Sequence[Notice] = NOTICES,
    containment: float = 0.8, block_words: int = 64,
) -> DataFrame:
    """License phrases and notices of every row of ``documents``, over its whole text.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places where a phrase's words stand consecutively),
    ``first_word`` and ``last_word`` (smallest and largest start of such a place, words counted from
    0; else null), ``base_labels`` (labels of those phrases), ``labels`` (also those of templates whose
    words a block contains to the share ``containment``), both sorted and comma-joined, and ``score``
    (the largest such share, 0 if none reaches it). A null or empty text has no words and no labels.
    Repeated rows each give a row; other columns are ignored.
    """
    split = {n: re.findall(_WORD, n.wording.lower()) for n in (*phrases, *notices)}
    longest = max(map(len, split.values()))
    if block_words < 2 * longest:
        raise ValueError(f"blocks need at least {2 * longest} words to hold every template with some room")
    step = block_words - longest + 1  # every run of `longest` words lies in the block that holds its start
    spark = documents.sparkSession

    known = sorted({w for own in split.values() for w in own})
    text_words = words("text", any_lower=all(map(str.isascii, known)))
    found = documents.select(F.explode(F.array_intersect(text_words, _literal(known))).alias("word"))
    counts = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}  # a row per template word at most
    order = sorted(known, key=lambda w: (counts.get(w, 0), w))

    index = []
    for notice, own in split.items():
        tokens = sorted(set(own), key=order.index)
        needed = math.ceil(containment * len(tokens) - 1e-9)
        phrase = own if notice in phrases else None
        for place, token in enumerate(tokens[: len(tokens) - needed + 1]):
            index.append((token, place, notice.label, tokens, needed, phrase))
    templates = spark.createDataFrame(
        index, "_token string, _place int, label string, _template array<string>, _needed int, _phrase array<string>"
    )
    rare = _literal(sorted({row[0] for row in index}))

    texts = documents.select(F.monotonically_increasing_id().alias("_row"), "doc_id", text_words.alias("_words"))
    last = F.when(F.arrays_overlap("_words", rare), F.size("_words") - 1).otherwise(0)
    starts = F.sequence(F.lit(0), last, F.lit(step))
    blocks = texts.select("_row", "doc_id", "_words", F.size("_words").alias("n_words"), F.explode(starts).alias("_start"))
    blocks = blocks.withColumn("_words", F.slice("_words", F.col("_start") + 1, block_words))
    # The first block of a text stays in any case, so that every document gets its row.
    blocks = blocks.where(F.arrays_overlap("_words", rare) | (F.col("_start") == 0))
    blocks = blocks.withColumn("_tokens", F.array_intersect(_literal(order), "_words"))
    fewest = min(row[4] for row in index)
    can_match = F.size("_tokens") >= fewest
    prefix = F.when(can_match, F.slice("_tokens", F.lit(1), F.greatest(F.size("_tokens") - fewest + 1, F.lit(0))))
    tokens = blocks.where(can_match | (F.col("_start") == 0)).select("*", F.posexplode_outer(prefix).alias("_at", "_word"))

    shared = F.array_intersect("_tokens", "_template")
    still = F.least(F.size("_tokens") - F.col("_at"), F.size("_template") - F.col("_place"))
    pairs = tokens.join(
        F.broadcast(templates),
        (F.col("_word") == F.col("_token")) & (F.size("_tokens") >= F.col("_needed")) & (still >= F.col("_needed"))
        & (F.size(shared) >= F.col("_needed")) & (F.element_at(shared, 1) == F.col("_word")),
        "left",
    )
    offsets = F.sequence(F.lit(0), F.least(F.lit(step), F.size("_words")) - 1)
    places = F.when(
        F.col("_phrase").isNotNull(),
        F.filter(offsets, lambda i: F.slice("_words", i + 1, F.size("_phrase")) == F.col("_phrase")),
    )
    pairs = pairs.withColumn("_places", places).withColumn("_share", F.size(shared) / F.size("_template"))
    is_base = F.size("_places") > 0

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    return pairs.groupBy("_row", "doc_id", "n_words").agg(
        F.coalesce(F.sum(F.when(is_base, F.size("_places"))), F.lit(0)).cast("long").alias("n_base"),
        F.min(F.when(is_base, F.col("_start") + F.array_min("_places"))).cast("long").alias("first_word"),
        F.max(F.when(is_base, F.col("_start") + F.array_max("_places"))).cast("long").alias("last_word"),
        joined(F.when(is_base, F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"),
        F.coalesce(F.max("_share"), F.lit(0.0)).alias("score"),
    ).select(
        "doc_id", F.col("n_words").cast("long"), "n_base", "first_word", "last_word", "base_labels", "labels", "score"
    )
