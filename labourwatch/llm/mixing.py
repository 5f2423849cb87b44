"""Mix sources to target weights by entropy balancing.

Each document gets an expected number of copies between 0 and `most`: the binomial
distribution of copies, tilted by exp(tilt * size), which is the distribution closest to
the untilted one whose expected words meet the source's target. The tilts solve a convex
dual problem with one unknown per source. Newton steps run as Spark aggregations over a
table of (source, size, documents); a step that leaves the bracket of the root halves it.
Expected copies are then rounded: every document has a fixed margin, its fraction minus a
hash of its id and text, and each source rounds up the documents above one cut, chosen from
a histogram of margins so that the source's words come nearest to the target.

Size is the number of words. Null texts have size 0 and documents of size 0 are never
taken. A null source is a source of its own. Repeated rows get equal numbers of copies. A
source without words has target 0. Reruns give the same copies. Only DataFrame functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labourwatch.llm.shared import WORD, stored, table

#: Bins of the margin histogram of a source; the cut is exact to one bin.
BINS = 20_000
MAX_STEPS, TOLERANCE = 60, 1e-6


def sizes(docs: DataFrame) -> DataFrame:
    """Per document its words, and a hash that fixes how it is rounded."""
    return docs.select("doc_id", *_keys())


def _keys() -> list[Column]:
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return [F.col("source"), words.alias("size"), F.xxhash64("doc_id", "text").alias("draw")]


def targets(sources: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target words per source (columns source, words): shares by repeating weights, capped and reshared.

    The sources are taken by code point, null last. A target stops at most * words; what
    is above goes to the others by weight until none is above. That level is found without a
    loop: sources are capped in the order of the cap per weight, up to the first that fits.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    by_ratio = Window.orderBy(F.col("words") / F.col("weight"), "place")
    so_far, rest = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (share * F.sum("words").over(everything) - F.coalesce(F.sum(most * F.col("words")).over(so_far), F.lit(0.0))) \
        / F.sum("weight").over(rest)
    fits = F.col("level") * F.col("weight") <= most * F.col("words")
    return (
        sources.withColumn("place", place).withColumn("weight", weight).withColumn("level", level)
        .withColumn("level", F.min(F.when(fits, F.struct(F.col("words") / F.col("weight"), "place", "level"))).over(everything)["level"])
        .select("source", "words", F.least(F.coalesce(F.col("level") * F.col("weight"), most * F.col("words")), most * F.col("words")).alias("target"))
    )


def _copies(most: float) -> Column:
    """Expected copies under a tilt. The exponent is bounded so that exp() stays finite."""
    power = F.greatest(F.least(F.col("tilt") * F.col("size") / F.col("mean"), F.lit(60.0)), F.lit(-60.0))
    return F.when(F.col("target") >= most * F.col("words"), F.lit(float(most))).otherwise(most / (1 + F.exp(-power)))


def balance(sized: DataFrame, wanted: DataFrame, most: float = 2.0) -> DataFrame:
    """The tilt of each source: source, words, target, mean, tilt."""
    counts = stored(sized.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "size-counts")
    means = counts.groupBy("source").agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean"))
    state = wanted.join(means, wanted["source"].eqNullSafe(means["source"]), "left").select(
        wanted["source"], "words", "target", F.coalesce("mean", F.lit(1.0)).alias("mean"),
        F.lit(0.0).alias("tilt"), F.lit(-64.0).alias("low"), F.lit(64.0).alias("high"), F.lit(False).alias("met"))
    for _ in range(MAX_STEPS):
        state = stored(state, "tilts")
        if not state.where("not met").take(1):
            break
        state = _step(counts, state, most)
    return state.select("source", "words", "target", "mean", "tilt")


def _step(counts: DataFrame, state: DataFrame, most: float) -> DataFrame:
    """One Newton step per source; the slope is the variance of the words taken."""
    rate = F.col("rate")
    at = counts.join(state, counts["source"].eqNullSafe(state["source"])).select(
        state["source"], "n", "size", "mean", _copies(most).alias("rate"))
    sums = at.groupBy("source").agg(
        F.sum(F.col("n") * F.col("size") * rate).alias("taken"),
        F.sum(F.col("n") * F.col("size") * F.col("size") / F.col("mean") * rate * (1 - rate / most)).alias("slope"))
    joined = state.join(sums, state["source"].eqNullSafe(sums["source"]), "left").select(
        state["*"], F.coalesce("taken", F.lit(0.0)).alias("taken"), F.coalesce("slope", F.lit(0.0)).alias("slope"))
    gap = F.col("target") - F.col("taken")
    joined = joined.withColumn("low", F.when(gap > 0, F.col("tilt")).otherwise(F.col("low"))) \
        .withColumn("high", F.when(gap > 0, F.col("high")).otherwise(F.col("tilt")))
    newton = F.when(F.col("slope") > 0, F.col("tilt") + gap / F.col("slope"))
    inside = (newton > F.col("low")) & (newton < F.col("high"))
    met = F.col("met") | (F.abs(gap) <= TOLERANCE * F.greatest("target", F.lit(1.0))) | (F.col("high") - F.col("low") < 1e-12)
    return joined.select(
        "source", "words", "target", "mean",
        F.when(met, F.col("tilt")).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2).alias("tilt"),
        "low", "high", met.alias("met"))


def _whole(most: float) -> tuple[Column, Column]:
    """Sure copies of a document, and the bin of its margin for one more (0: first to be rounded up)."""
    rate = _copies(most)
    sure = F.least(F.floor(rate), F.lit(int(most))).cast("long")
    draw = F.shiftrightunsigned("draw", 12) / float(2**52)
    margin = F.when((F.col("size") > 0) & (sure < int(most)), ((1 - (rate - sure) + draw) / 2 * BINS).cast("int"))
    return sure, margin


def plan_copies(sized: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2) -> DataFrame:
    """What decides the copies: per source its words, target, mean size, tilt and cut."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("words"))
    tilts = stored(balance(sized, stored(targets(sources, weights, share, most), "targets"), most), "balanced")
    sure, margin = _whole(most)
    each = sized.join(tilts, sized["source"].eqNullSafe(tilts["source"])).select(tilts["source"], "target", "size", sure.alias("sure"), margin.alias("bin"))
    bins = each.groupBy("source", "target", "bin").agg(F.sum(F.col("sure") * F.col("size")).alias("base"), F.sum("size").alias("more"))
    ordered = Window.partitionBy("source").orderBy("bin")
    left = F.col("target") - F.sum("base").over(Window.partitionBy("source"))
    cuts = (
        bins.withColumn("left", left).where("bin is not null")
        .withColumn("more", F.sum("more").over(ordered))
        .groupBy("source").agg(F.min(F.struct(F.abs(F.col("more") - F.col("left")).alias("off"), F.col("bin").alias("cut"))).alias("best"),
                               F.first(F.abs("left")).alias("none"))
        .select("source", F.when(F.col("best.off") < F.col("none"), F.col("best.cut")).otherwise(F.lit(-1)).alias("cut")))
    return tilts.join(cuts, tilts["source"].eqNullSafe(cuts["source"]), "left").select(tilts["*"], F.coalesce("cut", F.lit(-1)).alias("cut"))


def copies(most: int = 2) -> Column:
    """Copies of a document, over its columns size and draw joined with its source's plan."""
    sure, margin = _whole(most)
    return F.when(F.col("size") == 0, F.lit(0)).otherwise(sure + F.when(margin <= F.col("cut"), 1).otherwise(0)).cast("long")


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2) -> DataFrame:
    """The mixed corpus: the rows of docs, with all their columns, each as often as it is taken."""
    plan = stored(plan_copies(stored(sizes(docs), "sizes"), weights, share, most), "mix-plan")
    rows = docs.select(F.struct("*").alias("row"), *_keys())
    taken = rows.join(plan, rows["source"].eqNullSafe(plan["source"])).select("row", copies(most).alias("copies"))
    return taken.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from each document, with 150 % of all words shared among the sources."""
    sized = stored(sizes(table(spark, data_dir, "documents")), "sizes")
    plan = stored(plan_copies(sized), "mix-plan")
    return sized.join(plan, sized["source"].eqNullSafe(plan["source"])).select(
        "doc_id", "size", F.col("words").alias("source_size"), "target", (copies() * F.col("size")).alias("taken"))
