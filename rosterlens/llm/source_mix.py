"""Mix sources to target word counts by entropy balancing.

Each document gets a rate between 0 and 3: how often the mix takes it. Of all
rates that meet a source's target, entropy balancing takes those closest to 1.
Its convex dual has one multiplier for each source, and the rates follow from
it as 3 / (1 + 2 exp(-multiplier * size)): exponentially tilted, bounded, and 1
where the multiplier is 0. Newton's method finds the multipliers; each
iteration is one aggregation over the histogram of document sizes.

Rates become whole copies for each size class of a source, and a few passes
over the classes take up what rounding leaves, so that a source's words come
near its target even where few documents make it up. All steps are DataFrame
expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlens.llm.common import written

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: No document or source is taken more often than this.
MOST = 3
#: Parts that the documents of one source and size are ranked in.
PARTS = 64
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of words: runs of characters other than ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Target of each source (source, source_size -> target).

    Sources share all words by weight. None gets more than three times its own;
    what exceeds that is shared again by weight until no source is above. With
    the sources in order of the level at which they fill up, the final level is
    the first that the next source doesn't fill up at.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    rows = sizes.withColumn("weight", weight).withColumn("full", MOST * F.col("source_size") / F.col("weight"))
    order = Window.orderBy("full", F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(MOST * F.sum("source_size").over(before), F.lit(0))
    rows = rows.withColumn("level", left / F.sum("weight").over(onward))
    level = F.first(F.when(F.col("level") <= F.col("full"), F.col("level")), ignorenulls=True).over(everything)
    return rows.select("source", "source_size", F.least(MOST * F.col("source_size").cast("double"), F.col("weight") * level).alias("target"))


def _rate() -> Column:
    return MOST / (1 + (MOST - 1) * F.exp(-F.col("multiplier") * F.col("size") / F.col("mean")))


def _multipliers(classes: DataFrame, targets: DataFrame, precision: float = 1e-4, iterations: int = 40) -> DataFrame:
    """Newton's method on the dual, kept within a bracket; one multiplier for each source with a target inside its bounds."""
    mean = classes.groupBy("source").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    share = F.col("target") / F.col("source_size")
    state = targets.filter((F.col("target") > 0) & (share < MOST * (1 - 1e-9))).join(mean.withColumnRenamed("source", "own"), F.col("source").eqNullSafe(F.col("own"))).select(
        "source", "target", "mean", F.log((MOST - 1) * share / (MOST - share)).alias("multiplier"),
        F.lit(-1e9).alias("low"), F.lit(1e9).alias("high"), F.lit(1.0).alias("gap"))
    state = written(state, "mix-multipliers")
    for _ in range(iterations):
        rows = classes.filter("size > 0").withColumnRenamed("source", "own").join(state, F.col("source").eqNullSafe(F.col("own")))
        words, rate = F.col("size") * F.col("n"), _rate()
        slope = words * rate * (1 - rate / MOST) * F.col("size") / F.col("mean")
        at = rows.groupBy("source", "target", "mean", "multiplier", "low", "high").agg(F.sum(words * rate).alias("words"), F.sum(slope).alias("slope"))
        over = F.col("words") > F.col("target")
        at = at.withColumns({"low": F.when(over, F.col("low")).otherwise(F.col("multiplier")),
                             "high": F.when(over, F.col("multiplier")).otherwise(F.col("high")),
                             "gap": F.abs(F.col("words") / F.col("target") - 1)})
        newton = F.col("multiplier") - (F.col("words") - F.col("target")) / F.greatest("slope", F.lit(1e-9))
        step = F.greatest(F.col("multiplier") - 4, F.least(F.col("multiplier") + 4, newton))
        inside = F.when((step > F.col("low")) & (step < F.col("high")), step).otherwise((F.col("low") + F.col("high")) / 2)
        state = written(at.select("source", "target", "mean", F.when(F.col("gap") < precision, F.col("multiplier")).otherwise(inside).alias("multiplier"),
                                  "low", "high", "gap"), "mix-multipliers")
        if state.filter(F.col("gap") >= precision).isEmpty():
            break
    return state.select("source", "mean", "multiplier")


def _whole_copies(classes: DataFrame, targets: DataFrame, multipliers: DataFrame) -> DataFrame:
    """Copies that each class (source, size, n) is given in all."""
    rows = classes.join(targets.withColumnRenamed("source", "own"), F.col("source").eqNullSafe(F.col("own"))).drop("own")
    rows = rows.join(multipliers.withColumnRenamed("source", "own"), F.col("source").eqNullSafe(F.col("own")), "left").drop("own")
    rate = F.when(F.col("multiplier").isNotNull(), _rate()).when(F.col("target") > 0, MOST).otherwise(0)
    chance = F.pmod(F.xxhash64("source", "size"), F.lit(1 << 20)) / (1 << 20)
    rows = rows.withColumn("copies", F.least(MOST * F.col("n"), F.floor(F.col("n") * rate + chance)))
    own = Window.partitionBy("source")
    larger = own.orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    for _ in range(5):  # each pass leaves less than the size of the document that no longer fits
        rows = rows.withColumn("missing", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(own))
        room = F.when(F.col("missing") > 0, MOST * F.col("n") - F.col("copies")).otherwise(F.col("copies"))
        rows = rows.withColumn("room", F.when((F.col("size") > 0) & (F.col("size") <= F.abs("missing")), room).otherwise(0))
        left = F.abs("missing") - F.coalesce(F.sum(F.col("room") * F.col("size")).over(larger), F.lit(0))
        change = F.greatest(F.lit(0), F.least(F.col("room"), F.floor(left / F.greatest("size", F.lit(1)))))
        rows = rows.withColumn("copies", F.col("copies") + F.signum("missing").cast("bigint") * change)
    return rows.select("source", "size", "n", "source_size", "target", "copies")


def with_copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Say how often the mix takes each document.

    Adds ``size`` (words), ``source_size``, ``target`` (words, of the source)
    and ``copies`` (0 to 3) to ``docs``, in place of columns so named. A null
    source is a source of its own, last in order. Documents without words take
    no part in the balance and are taken once. The choice depends on doc_id, text, source and size only, so
    reruns agree.
    """
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(PARTS)).cast("int")
    rows = docs.drop("source_size", "target", "copies").withColumns({"size": word_count("text"), "__part": part})
    parts = written(rows.groupBy("source", "size", "__part").agg(F.count(F.lit(1)).alias("n")), "mix-sizes")
    classes = parts.groupBy("source", "size").agg(F.sum("n").alias("n"))
    sizes = classes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = written(source_targets(sizes, weights), "mix-targets")
    plan = written(_whole_copies(classes, targets, _multipliers(classes, targets)), "mix-copies")

    same = [F.col("source").eqNullSafe(F.col("__own")), F.col("size") == F.col("__own_size")]
    first = F.coalesce(F.sum("n").over(Window.partitionBy("source", "size").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranks = parts.withColumn("__first", first).select("source", "size", F.col("__part").alias("__own_part"), "__first")
    plan = ranks.join(plan.withColumnsRenamed({"source": "__own", "size": "__own_size", "n": "__n"}), same).drop("source", "size")
    rows = rows.join(plan, [*same, F.col("__part") == F.col("__own_part")])
    order = Window.partitionBy("source", "size", "__part").orderBy(F.xxhash64("doc_id", "text"), "doc_id")
    rank = F.col("__first") + F.row_number().over(order)
    base = F.floor(F.col("copies") / F.col("__n"))
    copies = base + (rank <= F.col("copies") - base * F.col("__n")).cast("int")
    return rows.withColumn("copies", F.when(F.col("size") == 0, 1).otherwise(copies).cast("int")).drop("__own", "__own_size", "__own_part", "__part", "__first", "__n")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document in a table folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return with_copies(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
