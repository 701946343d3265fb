"""Mixing sources to target weights by weighted fair queueing.

The documents of each source stand in shuffled order.  A document's virtual
finish time is the number of words its source has sent up to and including
it, divided by the source's target, so every source reaches its target at
time 1.  Sources smaller than their target start over, up to a fixed number
of passes.  All documents are then taken in the order of their finish times
until the budget is used up.

Running totals are taken inside slots of about ``SLOT_ROWS`` rows plus the
totals of the slots before, so the largest source is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.llm.text import WORD_PATTERN
from lakeworks.operators.keys import dense_surrogate_key
from lakeworks.session import materialize, read_table

SLOT_ROWS = 10_000
PASSES = 3


def word_count(text: Column) -> Column:
    """Words of the text; 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """``source``, ``source_no``, ``n_docs``, ``source_size`` and ``target`` of every source.

    Sources are numbered by code point, null last, and take the weights in
    turn.  They share as many words as there are; no target exceeds
    ``PASSES`` times its source, and what that frees goes to the others by
    weight.
    """
    totals = sized.groupBy("source").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("size").alias("source_size"))
    numbered = dense_surrogate_key(totals.orderBy(F.col("source").asc_nulls_last()), "source_no", start=0)
    turn = F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                        (F.col("source_no") % len(weights) + 1).cast("int"))
    sources = materialize(numbered.withColumn("weight", turn))
    most, level = F.col("source_size") * PASSES, 0.0
    budget = sources.agg(F.sum("source_size")).first()[0] or 0
    while True:
        full = most <= F.col("weight") * F.lit(level)
        given, open_weight = sources.agg(F.sum(F.when(full, most).otherwise(0)),
                                         F.sum(F.when(~full, F.col("weight")).otherwise(0.0))).first()
        higher = (budget - given) / open_weight if open_weight else level
        if higher <= level:
            break
        level = higher
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), most.cast("double"))).drop("weight")


def running_total(rows: DataFrame, group: str, slot: Column, order: list[str], amount: str, name: str) -> DataFrame:
    """Add the running sum of ``amount`` within ``group``; rows of a later ``slot`` come later in ``order``."""
    slotted = rows.withColumn("__slot", slot)
    before = Window.partitionBy(group).orderBy("__slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (slotted.groupBy(group, "__slot").agg(F.sum(amount).alias("__sum"))
              .select(group, "__slot", F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__start")))
    inside = Window.partitionBy(group, "__slot").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (slotted.withColumn("__inside", F.sum(amount).over(inside)).join(starts, [group, "__slot"])
            .withColumn(name, F.col("__start") + F.col("__inside")).drop("__slot", "__inside", "__start"))


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                weights: tuple[float, ...] = (1, 2, 3), seed: int = 17) -> DataFrame:
    """Copies of each document in the mix: ``key``, ``size``, ``source_size``, ``target``, ``copies``.

    Equal keys are shuffled to the same place.  Documents without words take
    nothing of the budget; they are in the mix as often as their neighbours.
    """
    sized = materialize(docs.select(F.col(key).alias("key"), F.col(source).cast("string").alias("source"),
                                    word_count(F.col(text)).alias("size")))
    sources = materialize(source_targets(sized, weights).withColumnRenamed("source", "__source"))
    joined = (sized.join(sources, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
              .withColumn("place", F.xxhash64(F.lit(seed), "key")))
    slots = F.ceil(F.col("n_docs") / SLOT_ROWS)
    slot = F.floor((F.col("place") / F.lit(2.0 ** 64) + 0.5) * slots)
    queue = materialize(running_total(joined, "source_no", slot, ["place", "key", "size"], "size", "sent")
                        .select("key", "size", "source_size", "target", "sent"))

    finish = lambda turn: (turn * F.col("source_size") + F.col("sent")) / F.col("target")
    begun = lambda turn: turn * F.col("source_size") + F.col("sent") - F.col("size") < F.col("target")
    turns = (queue.select("*", F.explode(F.array(*(F.lit(k) for k in range(PASSES)))).alias("turn"))
             .filter((F.col("target") > 0) & begun(F.col("turn"))).select("size", finish(F.col("turn")).alias("finish")))
    budget, rows = queue.agg(F.sum("size"), F.count(F.lit(1))).first()
    per_slot = F.lit(float(max(1, rows // SLOT_ROWS)))
    timed = turns.withColumn("slot", F.floor(F.col("finish") * per_slot))
    earlier = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    crossing = (timed.groupBy("slot").agg(F.sum("size").alias("words"))
                .withColumn("upto", F.sum("words").over(earlier)).filter(F.col("upto") > F.lit(budget or 0))
                .orderBy("slot").select("slot", F.col("upto") - F.col("words")).first())
    last = float("inf")
    if crossing:
        inside = Window.orderBy("finish").rangeBetween(Window.unboundedPreceding, 0)
        fits = (timed.filter(F.col("slot") == crossing[0]).withColumn("upto", F.sum("size").over(inside) + crossing[1])
                .filter(F.col("upto") <= budget).agg(F.max("finish")).first()[0])
        last = fits if fits is not None else crossing[0] / max(1, rows // SLOT_ROWS) - 1e-12
    copies = sum((F.when((F.col("target") > 0) & begun(F.lit(k)) & (finish(F.lit(k)) <= F.lit(last)), 1).otherwise(0)
                  for k in range(PASSES)), F.lit(0))
    return queue.select(F.col("key").alias(key), "size", "source_size", "target", copies.alias("copies"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document, repeats counted."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def keep_mixed(docs: DataFrame) -> DataFrame:
    """The documents of the mix with all their columns, each as often as the mix takes it."""
    mix = mix_sources(docs).groupBy(F.col("doc_id").alias("__key")).agg(F.max("copies").alias("__copies"))
    taken = docs.join(mix.filter("__copies > 0"), F.col("doc_id").eqNullSafe(F.col("__key")))
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*docs.columns)
