"""How the sources of a corpus differ in their words, within each language.

Every source of a language gives each term a share of its text. Sources are compared by a divergence of
these shares, summed over all terms, and each source's most typical terms are ranked by their own
part of its divergence from the whole language. Shares and divergences are integers, so results
don't depend on the order of any sum.

The value of a term depends only on how often it occurs in the source and in the language. So terms are
first grouped into cells of equal counts, the values are computed and ranked per cell, and only cells
that reach the report are expanded into terms again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize, new_work_dir

#: Shares are counted in parts of this number.
SCALE = 1_000_000_000

#: Bytes of a text to those of its terms: A-Z in lower case, all other ASCII but a-z as spaces.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20 for b in range(256))
_GROUP = ["lang", "source"]


def source_terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and characters outside ASCII in a UTF-8 text, with A-Z in lower case."""
    return text.translate(_TERM_BYTES).split()


def count_terms(documents: DataFrame, held_bytes: int = 16 << 20) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and the number of documents with it, ``docs``.

    Nulls count as empty texts. Every source also has a row with a null ``term``, which counts its
    documents. Tasks add up about ``held_bytes`` of text before anything is shuffled.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        held = 0

        def counted() -> Iterator[pd.DataFrame]:
            for (lang, source), (terms, docs) in groups.items():
                own = {"term": list(terms), "n": list(terms.values()), "docs": [docs[term] for term in terms]}
                yield pd.DataFrame(own).assign(lang=lang, source=source)[["lang", "source", "term", "n", "docs"]]
            groups.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                terms, docs = groups.setdefault((lang, source), (Counter({None: 0}), Counter()))
                own = source_terms(text)
                terms.update(own)
                docs.update(set(own))
                docs[None] += 1
                held += len(text)
                if held >= held_bytes:
                    yield from counted()
                    held = 0
        yield from counted()

    empty = F.lit("")
    texts = documents.select(
        F.coalesce("lang", empty).alias("lang"), F.coalesce("source", empty).alias("source"),
        F.coalesce("text", empty).cast("binary").alias("text"),
    )
    counts = texts.mapInPandas(count, "lang string, source string, term binary, n long, docs long")
    counts = counts.withColumn("term", F.col("term").cast("string"))
    # One shuffle by term serves these sums, whose parts the tasks have added up, and later ones per language.
    return counts.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term with ``count`` of ``total`` occurrences, among ``terms`` terms; never 0."""
    whole = F.greatest(total + terms, F.lit(1)).cast("decimal(20,0)")
    return F.call_function("div", (count + 1).cast("decimal(20,0)") * F.lit(SCALE), whole) + 1


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def pair_divergences(kept: DataFrame, groups: DataFrame, block_rows: int = 200_000) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source of the language) and ``value``, the divergence over all terms.

    The terms of a language are dealt into blocks of about ``block_rows`` rows; a block adds up the
    divergences of all its terms for every pair of sources, and the sums of the blocks are added.
    """

    def compare(terms: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        names = sources["source"].to_numpy("object")
        absent = sources["absent"].to_numpy("int64")
        row = terms["source"].map({name: i for i, name in enumerate(names)}).to_numpy("int64")
        column, found = pd.factorize(terms["term"])
        sums = np.zeros((len(names), len(names)), "int64")
        width = max((1 << 20) // max(len(names), 1), 1)
        for start in range(0, len(found), width):
            own = (column >= start) & (column < start + width)
            shares = np.repeat(absent[:, None], min(width, len(found) - start), axis=1)
            shares[row[own], column[own] - start] = terms["share"].to_numpy("int64")[own]
            for other, q in enumerate(shares):
                apart = shares - q
                sums[:, other] += (apart * apart // q).sum(axis=1)
        a, b = np.nonzero(~np.eye(len(names), dtype=bool))
        return pd.DataFrame({"lang": sources["lang"].iloc[0], "source": names[a], "item": names[b], "value": sums[a, b]})

    blocks = kept.groupBy("lang").agg((F.floor(F.count(F.lit(1)) / block_rows) + 1).alias("blocks"))
    groups = groups.join(blocks, "lang", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    sources = groups.select(
        "lang", "source", share(F.lit(0), F.col("total"), F.col("terms")).alias("absent"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
    )
    terms = kept.join(groups.select("lang", "source", "total", "terms", "blocks"), _GROUP).select(
        "lang", "source", "term", share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
        F.pmod(F.xxhash64("term"), "blocks").alias("block"),
    )
    sums = terms.groupBy("lang", "block").cogroup(sources.groupBy("lang", "block")).applyInPandas(
        compare, "lang string, source string, item string, value long"
    )
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def typical_terms(kept: DataFrame, groups: DataFrame, most: int = 200) -> DataFrame:
    """The ``most`` terms of each source that set it apart from its language: ``lang``, ``source``, ``item``, ``value``, ``rank``."""
    cells = kept.groupBy("lang", "source", "n", "lang_n").agg(F.count(F.lit(1)).alias("many")).join(groups, _GROUP)
    p = share(F.col("n"), F.col("total"), F.col("terms"))
    q = share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    cells = cells.select("lang", "source", "n", "lang_n", "many", p.alias("p"), q.alias("q")).where("p > q")
    cells = cells.select("lang", "source", "n", "lang_n", "many", divergence(F.col("p"), F.col("q")).alias("value"))

    # Cells of equal value are merged; as each holds a term at least, the highest `most` values are enough.
    falling = Window.partitionBy("lang", "source").orderBy(F.col("value").desc())
    values = cells.groupBy("lang", "source", "value").agg(F.sum("many").alias("many"))
    values = values.withColumn("place", F.row_number().over(falling)).where(F.col("place") <= most)
    before = F.coalesce(F.sum("many").over(falling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    values = values.select("lang", "source", "value", before.alias("before")).where(F.col("before") < most)

    chosen = cells.join(values, ["lang", "source", "value"]).select("lang", "source", "n", "lang_n", "value", "before")
    in_order = Window.partitionBy("lang", "source", "value").orderBy("term")
    terms = kept.join(chosen, ["lang", "source", "n", "lang_n"]).withColumn("place", F.row_number().over(in_order))
    terms = terms.where(F.col("place") <= most).withColumn("rank", (F.col("before") + F.col("place")).cast("int"))
    return terms.where(F.col("rank") <= most).select("lang", "source", F.col("term").alias("item"), "value", "rank")


def audit_sources(documents: DataFrame, min_documents: int = 3, most_terms: int = 200) -> DataFrame:
    """How far each source lies from the others of its language, and by which terms.

    Terms count in a language if at least ``min_documents`` of its documents have them. Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1 by falling value, equal ones by the
    item's UTF-8 bytes). In part ``pair`` the items are all other sources of the language; in part ``term`` the
    source's most typical terms, up to ``most_terms``.

    A null text, language or source counts as an empty one. Repeated rows are documents of their own.
    A source without terms is still compared; a language without any has the value 0 for each pair.
    An empty table gives an empty result, and other columns are ignored.
    """
    work = new_work_dir(documents.sparkSession, "source-audit")
    of_term = Window.partitionBy("lang", "term")
    counts = count_terms(documents).select(
        "lang", "source", "term", "n", F.sum("n").over(of_term).alias("lang_n"), F.sum("docs").over(of_term).alias("lang_docs"),
        (F.col("source") == F.min("source").over(of_term)).cast("int").alias("leads"),  # 1 in one row of each term
    )
    counts = counts.where(F.col("term").isNull() | (F.col("lang_docs") >= min_documents)).drop("lang_docs")
    counts = materialize(counts, f"{work}/counts")
    kept = counts.where(F.col("term").isNotNull())

    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.sum("leads").alias("terms"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.where(F.col("term").isNull()).select("lang", "source").join(totals, _GROUP, "left").join(langs, "lang", "left")
    groups = materialize(groups.na.fill(0, ["total", "lang_total", "terms"]), f"{work}/groups")

    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    pairs = pair_divergences(kept, groups).withColumn("rank", F.row_number().over(order))
    parts = pairs.withColumn("part", F.lit("pair")).unionByName(typical_terms(kept, groups, most_terms).withColumn("part", F.lit("term")))
    return parts.select("lang", "source", "part", "item", "value", "rank")
