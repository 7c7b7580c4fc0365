"""Mixing of sources to target weights by Pareto order sampling.

Each document is due a number of copies that follows from its source's target and from
a preference among the source's documents.  The whole part is given for certain.  What
is left are its inclusion odds: documents are ranked by random odds divided by inclusion
odds and taken in that order until the source meets its target (Rosén 1997).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.sources.store import checkpointer

BINS = 1 << 16
# Preferences count in eighths of a doubling, so a source has few classes of them.
STEPS_PER_DOUBLING = 8
# Up to this length documents are preferred alike; longer ones less, with the root of their length.
EVEN_WORDS = 1000
MOST_BROADCAST_ROWS = 100_000
WORD = "[^ \\x09-\\x0D]+"
_KEY = ["source_name", "no_source"]


def _filled(rows: DataFrame, group: Sequence[str], budget: Column) -> DataFrame:
    """Share each group's budget among its rows by ``weight``, none above ``most``, as ``target``.

    What a row can't take goes to the others.  Rows fill up in the order of ``most`` per
    weight, so the level at which the rest share is found with running sums.
    """
    whole = Window.partitionBy(*group)
    before = whole.orderBy("fills_at", "place").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = F.try_divide(left, F.col("weights") - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (
        rows.withColumns({"fills_at": F.col("most") / F.col("weight"), "budget": budget, "weights": F.sum("weight").over(whole)})
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(whole))
        .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
        .drop("fills_at", "budget", "weights", "level")
    )


def with_targets(sources: DataFrame, budget: float = 1.5, most_copies: float = 2.0) -> DataFrame:
    """Share a budget among sources by weight, none above ``most_copies`` times its size.

    ``sources`` has one row per ``source`` with ``source_size`` and ``weight``.
    The budget is ``budget`` times all sizes.  What a source can't take goes to the
    others by weight.  Adds ``target``.
    """
    # one row per source; a source's target depends on all the others
    rows = sources.withColumns(
        {"weight": F.col("weight").cast("double"), "most": F.col("source_size") * F.lit(float(most_copies)), "place": F.col("source")}
    )
    return _filled(rows, [], F.sum("source_size").over(Window.partitionBy()) * budget).drop("most", "place")


def _with_class_rows(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Join documents to the row of their source and class without moving large sources.

    Few rows are broadcast.  Of many, those of the thousand largest classes are, and the
    documents of the others, each at most a thousandth of all, are joined in a shuffle.
    """
    on = [*_KEY, "class"]
    if classes.count() <= MOST_BROADCAST_ROWS:
        return rows.join(F.broadcast(classes), on, "left")
    large = checkpointer(rows.sparkSession)(classes.orderBy(F.desc("class_size"), *on).limit(1000))
    others = rows.join(F.broadcast(large.select(*on)), on, "left_anti").join(classes, on, "left")
    return rows.join(F.broadcast(large), on).unionByName(others)


def _last_ranks(ranked: DataFrame, classes: DataFrame) -> DataFrame:
    """Per source the rank up to which documents get another copy.

    Sizes are summed in bins of the rank; only the bin in which the source meets its
    target is put in order.
    """
    rest = F.sum(F.col("target") - F.col("whole") * F.col("class_size")).alias("rest")
    rests = classes.groupBy(*_KEY).agg(rest)
    running = Window.partitionBy(*_KEY).orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    bins = ranked.groupBy(*_KEY, "bin").agg(F.sum("size").alias("bin_size")).withColumn("up_to_bin", F.sum("bin_size").over(running))
    # the first bin that ends beyond the rest; without one, all documents are taken
    reached = bins.join(rests, _KEY).where("up_to_bin > rest").groupBy(*_KEY, "rest").agg(F.min(F.struct("bin", "bin_size", "up_to_bin")).alias("last"))
    reached = reached.select(*_KEY, "rest", "last.bin", (F.col("last.up_to_bin") - F.col("last.bin_size")).alias("before_bin"))
    inside = Window.partitionBy(*_KEY).orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("before_bin") + F.coalesce(F.sum("size").over(inside), F.lit(0)) + F.col("size") / 2
    ordered = ranked.join(reached, [*_KEY, "bin"]).withColumn("taken", middle <= F.col("rest"))
    return ordered.groupBy(*_KEY).agg(
        F.coalesce(F.max(F.when(F.col("taken"), F.col("rank"))), F.min(F.col("bin") / BINS) - F.lit(2.0**-54)).alias("last_rank")
    )


def pareto_mix(docs: DataFrame, targets: DataFrame, most_copies: float = 2.0, seed: int = 7) -> DataFrame:
    """Choose how often the mix takes each document so that sources meet their targets.

    ``docs`` has ``doc_id``, ``source`` and ``size``, and may have a positive
    ``preference`` (1 if absent or null).  ``targets`` has ``source``, ``source_size`` and
    ``target``, all once per source, the target at most ``most_copies`` times the size.
    Adds ``source_size``, ``target``, ``expected_copies`` and ``copies``; columns of
    these names are replaced.

    Within a source, expected copies are in proportion to preference, none above
    ``most_copies``, and so that their words add up to the target.  Every document gets
    the whole part of them for certain and one more by Pareto order sampling, with the
    rest as its inclusion odds.  So the words taken are fixed, not random, but for half
    a document.  Null sources are a source.  Empty documents and sources without a
    target are taken 0 times.  Random numbers follow from ``doc_id``, so reruns agree,
    and rows that share a ``doc_id`` and a preference are drawn together.

    Documents are not moved between tasks; only ids, sizes and ranks are.
    """
    docs = docs.drop("source_size", "target", "expected_copies", "copies")
    save = checkpointer(docs.sparkSession)
    key = F.coalesce("source", F.lit("")).alias("source_name"), F.col("source").isNull().alias("no_source")
    preference = F.coalesce("preference", F.lit(1.0)) if "preference" in docs.columns else F.lit(1.0)
    kind = F.round(F.log2(preference) * STEPS_PER_DOUBLING).cast("int").alias("class")
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) * F.lit(2.0**-53)
    thin = save(docs.select("doc_id", "size", *key, kind, uniform.alias("uniform")))

    known = targets.select(*key, "source_size", F.col("target").alias("source_target"))
    classes = thin.groupBy(*_KEY, "class").agg(F.sum("size").alias("class_size")).join(known, _KEY)
    classes = classes.withColumns(
        {
            "most": F.col("class_size") * F.lit(float(most_copies)),
            "weight": F.greatest("class_size", F.lit(1e-9)) * F.pow(F.lit(2.0), F.col("class") / STEPS_PER_DOUBLING),
            "place": F.col("class"),
        }
    )
    classes = _filled(classes, _KEY, F.col("source_target")).withColumn("expected", F.coalesce(F.try_divide("target", "class_size"), F.lit(0.0)))
    # rounding must not turn a whole number of copies into odds of almost 1
    whole = F.floor(F.col("expected") + 1e-9)
    odds = F.greatest(F.col("expected") - whole, F.lit(0.0))
    classes = save(classes.select(*_KEY, "class", "class_size", "source_size", "source_target", "target", "expected", whole.alias("whole"), odds.alias("odds")))

    rank = F.col("uniform") * (1 - F.col("odds")) / (F.col("uniform") * (1 - F.col("odds")) + (1 - F.col("uniform")) * F.col("odds"))
    ranked = _with_class_rows(thin, classes.drop("target")).where("odds > 0 and size > 0").select(*_KEY, "doc_id", "size", rank.alias("rank"))
    last = save(_last_ranks(ranked.withColumn("bin", F.floor(F.col("rank") * BINS)), classes))

    chosen = classes.drop("target").join(last, _KEY, "left").fillna({"last_rank": 2.0})
    others = [name for name in docs.columns if name not in ("doc_id", "size")]
    rows = docs.select("doc_id", "size", F.struct(*others).alias("others"), *key, kind, uniform.alias("uniform"))
    rows = _with_class_rows(rows, chosen)
    extra = (F.col("odds") > 0) & (rank <= F.col("last_rank"))
    copies = F.when(F.col("size") > 0, F.coalesce(F.col("whole") + F.when(extra, 1).otherwise(0), F.lit(0))).otherwise(0)
    return rows.select(
        *(F.col(name) if name in ("doc_id", "size") else F.col(f"others.`{name}`") for name in docs.columns),
        "source_size",
        F.col("source_target").alias("target"),
        F.when(F.col("size") > 0, F.col("expected")).otherwise(0.0).alias("expected_copies"),
        copies.cast("long").alias("copies"),
    )


def source_mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), budget: float = 1.5, most_copies: float = 2.0) -> DataFrame:
    """Mix documents whose sources, in the order of their names, have repeating ``weights``.

    Returns one row per row of ``docs``: the row itself as the struct ``document``,
    ``doc_id``, ``source``, ``size`` (its words), ``source_size``, ``target`` and
    ``copies``.  A null text has no words and is taken 0 times.  Within a source,
    documents of more than ``EVEN_WORDS`` words are due fewer copies, so that a few
    very long ones don't take the place of many.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    sources = docs.select("source", size).groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    chosen = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    targets = with_targets(sources.withColumn("weight", chosen), budget, most_copies)
    preference = F.sqrt(F.least(F.lit(1.0), F.lit(float(EVEN_WORDS)) / F.greatest("size", F.lit(1)))).alias("preference")
    rows = docs.select(F.struct("*").alias("document"), "doc_id", "source", size)
    return pareto_mix(rows.select("*", preference), targets, most_copies)


def mixed_sources(spark, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    mix = source_mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
