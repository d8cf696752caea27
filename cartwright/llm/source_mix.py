"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a token budget. A source is taken whole as many times as its budget
allows; the rest of the budget is sampled: each document draws an exponential key divided
by its quality weight, and documents are taken in key order until their sizes fill the
rest (Efraimidis and Spirakis). Everything is DataFrame operations.

No source is sorted in one task. Its keys are cut into about sqrt(n) ranges; sizes are
summed per range, the sums give each range its starting point, and only then are the
documents of one range put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.llm.staging import staged

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3


def word_count(text: Column) -> Column:
    """Number of words, separated by ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Token budget per source of ``sizes`` (``source``, ``size``).

    Sources in ascending order, null last, take ``weights`` in turn and share the total
    size by weight. A budget ends at ``most_repeats`` times its source's size, and what it
    leaves goes to the others by weight. Returns source, source_size, documents, target.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    order = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    turns = F.array(*[F.lit(float(w)) for w in weights])
    sources = sources.withColumn("share", F.element_at(turns, (order % len(weights) + 1).cast("int")))
    sources = sources.withColumn("most", F.col("source_size") * F.lit(most_repeats))
    # Budgets per unit of weight at which sources fill up; the first to fill come first.
    by_limit = Window.orderBy(F.col("most") / F.col("share"), F.asc_nulls_last("source"))
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0))
    weight_left = F.sum("share").over(everything) - F.coalesce(F.sum("share").over(earlier), F.lit(0.0))
    sources = sources.withColumn("level", left / weight_left)
    full = F.col("most") <= F.col("level") * F.col("share")
    level = F.max(F.when(~full, F.col("level"))).over(everything)
    target = F.when(full, F.col("most").cast("double")).otherwise(level * F.col("share"))
    return sources.select("source", "source_size", "documents", target.alias("target"))


def _fitting(documents: Column, left: Column) -> Column:
    """Of an array of documents (place, size) in key order, those that fit into what is left of the budget."""
    none = F.filter(documents, lambda d: F.lit(False))

    def add(state: Column, d: Column) -> Column:
        more = F.struct((state["left"] - d["size"]).alias("left"), F.concat(state["taken"], F.array(d)).alias("taken"))
        return F.when(d["size"] <= state["left"], more).otherwise(state)

    return F.aggregate(documents, F.struct(left.alias("left"), none.alias("taken")), add, lambda state: state["taken"])


def _filled(drawn: DataFrame) -> DataFrame:
    """``drawn`` with more documents chosen: those after one that was too large, as far as they fit.

    Stretches that fit as a whole are taken at once; only the one where the budget ends is read in order.
    """
    left = F.first("rest") - F.sum(F.when(F.col("chosen"), F.col("size")).otherwise(0))
    state = staged(drawn.groupBy("source").agg(left.alias("gap"), F.lit(-1).cast("long").alias("after")), "mix-gaps")
    rows = drawn.where(~F.col("chosen") & (F.col("size") > 0)).select("source", "size", F.col("stretch").cast("long").alias("stretch"), "place")
    more = None
    while True:
        fits = rows.alias("r").join(state.alias("s"), F.expr("r.source <=> s.source AND r.size <= s.gap AND r.stretch > s.after"))
        fits = fits.select("r.*", "gap")
        sums = fits.groupBy("source", "stretch").agg(F.sum("size").alias("total"), F.first("gap").alias("gap"))
        running = F.sum("total").over(Window.partitionBy("source").orderBy("stretch"))
        sums = sums.withColumn("left", F.col("gap") - running + F.col("total")).where("left >= 0")
        ends = F.min(F.when(F.col("total") > F.col("left"), F.struct("stretch", "left"))).alias("end")
        ends = staged(sums.groupBy("source").agg(ends), "mix-ends")
        if ends.isEmpty():
            break
        near = fits.alias("f").join(ends.alias("e"), F.expr("f.source <=> e.source")).select("f.*", "end")
        whole = near.where("end IS NULL OR stretch < end.stretch").select("source", "stretch", "place", "size")
        last = near.where("stretch = end.stretch").groupBy("source", "stretch")
        last = last.agg(F.sort_array(F.collect_list(F.struct("place", "size"))).alias("documents"), F.first("end.left").alias("left"))
        last = last.select("source", "stretch", F.inline(_fitting(F.col("documents"), F.col("left"))))
        taken = staged(whole.unionByName(last), "mix-more")
        more = taken if more is None else more.unionByName(taken)
        used = taken.groupBy("source").agg(F.sum("size").alias("used")).alias("u")
        state = state.alias("s").join(ends.alias("e"), F.expr("s.source <=> e.source")).join(used, F.expr("s.source <=> u.source"))
        state = staged(state.where("end IS NOT NULL").select("s.source", (F.col("gap") - F.col("used")).alias("gap"), F.col("end.stretch").alias("after")), "mix-gaps")
    if more is None:
        return drawn
    more = more.select("source", "stretch", "place", F.lit(True).alias("more")).alias("m")
    found = drawn.alias("d").join(more, F.expr("d.source <=> m.source AND d.stretch = m.stretch AND d.place = m.place"), "left")
    chosen = F.col("chosen") | F.col("more").isNotNull()
    return staged(found.select(*[f"d.{c}" for c in drawn.columns if c != "chosen"], chosen.alias("chosen")), "mix-draws")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_repeats: int = MOST_REPEATS, seed: int = 7
) -> DataFrame:
    """How often each document is taken so that every source meets its token budget.

    ``docs`` holds doc_id, source, size (tokens; not null) and quality (a positive sampling
    weight). Returns these columns with source_size, target, times (how often the document
    is taken) and taken (``times * size``). A document larger than what is left of the budget is
    passed over, and later ones that fit are taken. The last document taken from a source is the one
    whose size comes nearest to what is left of the budget. Draws depend only on doc_id
    and ``seed``, so reruns agree. Rows of size 0 fill no budget and come with the
    complete passes only. A null source is a source of its own; rows that repeat an id count
    separately.
    """
    docs = staged(docs.select("doc_id", "source", "size", F.col("quality").cast("double").alias("quality")), "mix-sizes")
    least = docs.groupBy("source").agg(F.min("quality").alias("least_quality"))
    targets = source_targets(docs, weights, most_repeats).alias("t")
    targets = targets.join(least.alias("l"), F.expr("t.source <=> l.source")).select("t.*", "least_quality")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(1))
    targets = targets.withColumn("passes", passes.cast("long"))
    targets = staged(
        targets.withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("passes") * F.col("source_size"))), "mix-targets"
    )

    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(2.0**53)
    drawn = docs.alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source")).select("d.*", *[f"t.{c}" for c in targets.columns if c != "source"])
    drawn = drawn.withColumn("key", -F.log(uniform) / F.col("quality"))
    within = F.floor((1 - F.exp(-F.col("key") * F.col("least_quality"))) * F.ceil(F.sqrt("documents")))
    drawn = drawn.withColumn("stretch", within)

    stretches = drawn.groupBy("source", "stretch").agg(F.sum("size").alias("stretch_size"))
    before = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.withColumn("earlier", F.coalesce(F.sum("stretch_size").over(before), F.lit(0))).drop("stretch_size")
    drawn = drawn.alias("d").join(stretches.alias("s"), F.expr("d.source <=> s.source AND d.stretch = s.stretch")).select("d.*", "earlier")

    in_order = Window.partitionBy("source", "stretch").orderBy("key", "doc_id", "size")
    drawn = drawn.withColumn("place", F.row_number().over(in_order))
    reached = F.col("earlier") + F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    chosen = (F.col("size") > 0) & (reached <= F.col("rest"))
    drawn = _filled(staged(drawn.withColumn("chosen", chosen), "mix-draws"))

    gaps = drawn.groupBy("source").agg((F.first("rest") - F.sum(F.when(F.col("chosen"), F.col("size")).otherwise(0))).alias("gap"))
    open_rows = drawn.where(~F.col("chosen") & (F.col("size") > 0) & (F.col("rest") > 0)).select("source", "size", "stretch", "place")
    off = F.abs(F.col("size") - F.col("gap"))
    last = open_rows.alias("o").join(gaps.alias("g"), F.expr("o.source <=> g.source")).where(off < F.col("gap"))
    last = last.groupBy("o.source").agg(F.min(F.struct(off.alias("off"), "stretch", "place")).alias("last"))
    joined = drawn.alias("d").join(
        last.alias("l"), F.expr("d.source <=> l.source AND d.stretch = l.last.stretch AND d.place = l.last.place"), "left"
    )
    times = F.col("passes") + (F.col("chosen") | F.col("last").isNotNull()).cast("long")
    return joined.select("doc_id", "d.source", "size", "quality", "source_size", "target", times.alias("times"), (times * F.col("size")).alias("taken"))
