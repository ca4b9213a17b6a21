"""Mixing the sources of a corpus to target weights.

The weights share out a budget of words by capped water-filling: a source whose share exceeds
the permitted number of passes over it is clamped there, and what it can't use goes to the others
by weight, until every target is feasible. Each source is then repeated whole as often as its
target allows; the rest comes from a seeded sample of its documents. Documents are never cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from quarry.session import materialize, new_work_dir

_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Runs of characters other than ASCII white space (null: 0)."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(_WORD)).cast("long")


def fill_to_capacity(sources: DataFrame, budget: float) -> DataFrame:
    """Add ``target`` to ``sources`` (``weight``, ``capacity``): the budget by weight, none above its capacity.

    Each pass clamps the sources that the current words per weight would overfill and shares the
    rest anew. A pass reduces all sources to one row of sums; nothing else reaches the driver.
    """
    level = 0.0
    while True:
        full = F.col("capacity") <= F.col("weight") * level
        sums = sources.agg(
            F.sum(F.when(full, F.col("capacity"))).alias("clamped"), F.sum(F.when(~full, F.col("weight"))).alias("open")
        ).first()
        if not sums.open:
            break
        raised = (budget - (sums.clamped or 0)) / sums.open
        if raised <= level:
            break
        level = raised
    return sources.withColumn("target", F.least(F.col("capacity").cast("double"), F.col("weight") * F.lit(level)))


def _fill_gaps(sized: DataFrame, gaps: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Rows (``_chosen``) behind each source's group ``_cut`` that fit into its ``_gap``, and the gaps that they leave.

    Only the first groups that hold enough fitting documents are put in order.
    """
    same = F.col("source").eqNullSafe(F.col("_short"))
    fits = sized.join(gaps, same).where("_group > _cut and size > 0 and size <= _gap")
    before = Window.partitionBy("source").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sums = fits.groupBy("source", "_group", "_gap").agg(F.sum("size").alias("_sum"))
    first = sums.withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0))).where("_before < _gap")
    first = first.select(F.col("source").alias("_from"), F.col("_group").alias("_in"))
    in_order = Window.partitionBy("source").orderBy("_group", "_order", "_row").rowsBetween(Window.unboundedPreceding, 0)
    rows = fits.join(first, F.col("source").eqNullSafe(F.col("_from")) & (F.col("_group") == F.col("_in")))
    rows = rows.select("source", "_group", "_row", "size", (F.sum("size").over(in_order) <= F.col("_gap")).alias("_fits"))
    rows = materialize(rows, f"{path}/rows")
    filled = rows.groupBy("source").agg(
        F.sum(F.when(F.col("_fits"), F.col("size")).otherwise(0)).alias("_filled"), F.max("_group").alias("_last")
    )
    left = gaps.join(filled, same, "left").select(
        "_short", (F.col("_gap") - F.coalesce("_filled", F.lit(0))).alias("_gap"), F.coalesce("_last", "_cut").alias("_cut")
    )
    return rows.where("_fits").select(F.col("_row").alias("_chosen")), materialize(left, f"{path}/gaps")


def mix_sources(
    documents: DataFrame, weights: DataFrame, budget_share: float = 1.5, max_passes: float = 2.0, seed: int = 17,
    sample_groups: int = 1024, fillings: int = 6,
) -> DataFrame:
    """How much of every document the mix takes.

    ``weights`` has one positive ``weight`` per ``source`` (null is a source of its own). The mix
    is ``budget_share`` times all words; no source is passed over more than ``max_passes`` times.

    Returns ``doc_id``, ``size`` (its words), ``source_size``, ``target`` (both of its source),
    ``taken`` (words taken, repeats counted) and ``passes`` (how often the document is passed
    over), and ``row_key`` if ``documents`` has it. A seeded hash deals each source's documents into
    ``sample_groups`` groups. Groups are taken whole while the target allows; from the next one come
    whole documents in the order of their hashes while they fit. A long document can leave a gap there. It is
    closed by the one document that brings the source's words nearest to the target. If none comes near, documents that fit
    into the gap are taken from the groups behind first, up to ``fillings`` times. So no source is sorted. Documents without
    words take none. Repeated rows each count.
    """
    order = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    key = [name for name in documents.columns if name == "row_key"]
    work = new_work_dir(documents.sparkSession, "mix")
    sized = materialize(
        documents.select(*key, "doc_id", "source", word_count("text").alias("size"), order.alias("_order"))
        .withColumn("_group", F.pmod("_order", F.lit(sample_groups)).cast("int"))
        .withColumn("_row", F.monotonically_increasing_id()),
        f"{work}/sizes",
    )
    groups = sized.groupBy("source", "_group").agg(F.sum("size").alias("_group_size"))
    totals = groups.groupBy("source").agg(F.sum("_group_size").alias("source_size"))
    weighted = weights.select(F.col("source").alias("_source"), "weight")
    sources = materialize(
        totals.join(weighted, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        .withColumn("capacity", F.col("source_size") * max_passes),
        f"{work}/sources",
    )
    budget = (sources.agg(F.sum("source_size")).first()[0] or 0) * budget_share
    targets = fill_to_capacity(sources, budget).select(F.col("source").alias("_source"), "source_size", "target")

    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    before = Window.partitionBy("source").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("target") - whole * F.col("source_size") - F.coalesce(F.sum("_group_size").over(before), F.lit(0))
    plan = groups.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        "_source", F.col("_group").alias("_of"), "_group_size", "source_size", "target", whole.cast("int").alias("_whole"),
        left.alias("_left"),
    )
    planned = sized.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_group") == F.col("_of")))

    in_order = Window.partitionBy("source").orderBy("_order", "_row").rowsBetween(Window.unboundedPreceding, 0)
    last = materialize(
        planned.where("_left > 0 and _left < _group_size")
        .select("source", "_row", "size", "_left", (F.sum("size").over(in_order) <= F.col("_left")).alias("_fits")),
        f"{work}/last-groups",
    )
    fitting = last.where("_fits").select(F.col("_row").alias("_chosen"))
    gaps = last.groupBy(F.col("source").alias("_short")).agg(
        (F.first("_left") - F.sum(F.when(F.col("_fits"), F.col("size")).otherwise(0))).alias("_gap")
    )
    cuts = planned.where("_left > 0 and _left < _group_size").groupBy(F.col("source").alias("_short")).agg(F.max("_group").alias("_cut"))
    gaps = gaps.withColumnRenamed("_short", "_of").join(cuts, F.col("_of").eqNullSafe(F.col("_short"))).drop("_of")
    gaps = materialize(gaps, f"{work}/gaps-0")
    behind = planned.where("_left < _group_size and size > 0").select("source", "_row", "_order", "size")
    for number in range(fillings + 1):
        # A document that nearly closes a gap ends the search for its source; so does the last round.
        near = F.col("_miss") < F.col("_gap") if number == fillings else F.col("_miss") * 20 <= F.col("_gap")
        closing = (
            behind.join(gaps, F.col("source").eqNullSafe(F.col("_short")))
            .withColumn("_miss", F.abs(F.col("size") - F.col("_gap"))).where(near)
            .join(fitting, F.col("_row") == F.col("_chosen"), "left").where(F.col("_chosen").isNull())
            .groupBy("_short").agg(F.min(F.struct("_miss", "_order", "_row")).alias("_best"))
        )
        closing = materialize(closing.select("_short", F.col("_best._row").alias("_chosen")), f"{work}/closing-{number}")
        fitting = fitting.union(closing.select("_chosen"))
        gaps = gaps.join(closing.select(F.col("_short").alias("_done")), F.col("_short").eqNullSafe(F.col("_done")), "left_anti")
        if number == fillings or gaps.where("_gap > 0").isEmpty():
            break
        more, gaps = _fill_gaps(sized, gaps, f"{work}/filling-{number}")
        fitting = fitting.union(more)
    chosen = materialize(fitting, f"{work}/chosen")
    again = F.col("_chosen").isNotNull() | ((F.col("_left") > 0) & (F.col("_left") >= F.col("_group_size")))
    return (
        planned.join(chosen, F.col("_row") == F.col("_chosen"), "left")
        .withColumn("passes", F.col("_whole") + again.cast("int"))
        .select(*key, "doc_id", "size", "source_size", "target", (F.col("size") * F.col("passes")).alias("taken"), "passes")
    )


def repeat_documents(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents of a mix, each as often as the mix passes over it.

    Rows are matched by ``row_key`` if ``documents`` has it, and otherwise by ``doc_id``, which has to
    be unique then.
    """
    key = "row_key" if "row_key" in documents.columns else "doc_id"
    chosen = mix.where("passes > 0").select(F.col(key).alias("key"), "passes")
    packed = documents.select(F.col(key).alias("own"), F.struct("*").alias("row"))
    copies = packed.join(chosen, F.col("own").eqNullSafe(F.col("key")))
    return copies.select("row", F.explode(F.sequence(F.lit(1), "passes"))).select("row.*")
