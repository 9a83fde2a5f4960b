"""Mixing of sources to target weights: capped water-filling, then seeded repetitions.

Each source gets a share of the wanted words by its weight, but no more than a number
of epochs over its own words; what a capped source cannot take goes to the others by
weight. A source's target is then met with whole repetitions of all its documents and
one seeded part of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remessa.llm.words import WORD_PATTERN
from remessa.session import bounded_broadcast

# A source's documents fall into 4,096 slices, by the highest 12 bits of their draws.
SLICE_SHIFT = 52


def word_count(text: str) -> Column:
    """Column: the number of words of a text; 0 for a missing one."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _draw(docs: DataFrame, key: str, text: str, seed: int) -> Column:
    """A document's seeded place in the order in which its source is sampled."""
    return F.xxhash64(F.lit(seed), docs[key], docs[text])


def water_fill(sources: DataFrame, weights: Sequence[float], wanted: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` to sources ``(source, source_size)``.

    ``weights`` are dealt to the sources in code point order, NULL last, and repeat.
    ``wanted`` is the size of the mix as a share of all sources. The table has one row
    per source, so its windows may use one task.

    With sources in order of cap over weight, the level (target over weight) grows as
    long as the next source is capped by it and falls afterwards. Its peak is the level
    at which repeated redistribution comes to rest.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    dealt = F.array(*[F.lit(float(w)) for w in weights])
    return (sources.withColumn("weight", F.get(dealt, (F.row_number().over(by_name) - 1) % len(weights)))
            .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
            .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(wanted)))
            .withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                        / F.sum("weight").over(onward))
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def _cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, the whole repetitions and the draws that are taken once more.

    Documents are taken by draw while they fit; one more, the nearest in size to the
    words still missing, fills the gap. Sizes are summed per slice of draws first, so
    that only one slice per source has to be ordered, whatever the source's size.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = (targets.withColumn("whole", whole)
               .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))
    same_source = F.col("source").eqNullSafe(F.col("of"))
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("size"))
    up_to = Window.partitionBy("source").orderBy("slice")
    opened = (slices.withColumn("reached", F.sum("size").over(up_to))
              .join(targets.select(F.col("source").alias("of"), "rest"), same_source)
              .where("reached > rest").groupBy("source").agg(F.min_by(
                  F.struct("slice", (F.col("rest") - F.col("reached") + F.col("size")).alias("room")), "slice").alias("at"))
              .select(F.col("source").alias("of"), F.col("at.slice").alias("cut_slice"), "at.room"))
    by_draw = Window.partitionBy("source").orderBy("draw")
    cut = (sized.join(opened, same_source & (F.col("slice") == F.col("cut_slice")))
           .groupBy("source", "draw", "room").agg(F.sum("size").alias("size"))
           .withColumn("reached", F.sum("size").over(by_draw)).where("reached > room")
           .groupBy("source").agg(F.min_by(
               F.struct("draw", (F.col("room") - F.col("reached") + F.col("size")).alias("missing")), "draw").alias("at"))
           .select(F.col("source").alias("of"), F.col("at.draw").alias("cut"), "at.missing"))
    gap = F.abs(F.col("size") - F.col("missing"))
    filler = (sized.join(cut, same_source).where((F.col("draw") >= F.col("cut")) & (gap < F.col("missing")))
              .groupBy("source").agg(F.min(F.struct(gap, "draw")).getField("draw").alias("filler"))
              .withColumnRenamed("source", "filled"))
    return (targets.join(cut, same_source, "left")
            .join(filler, F.col("source").eqNullSafe(F.col("filled")), "left")
            .select("source", "source_size", "target", "whole", "cut", "filler"))


def _copies(draw: Column, plan: DataFrame) -> Column:
    """How often a document is taken."""
    once_more = F.coalesce(draw < plan["cut"], F.lit(False)) | F.coalesce(draw == plan["filler"], F.lit(False))
    return (plan["whole"] + once_more.cast("long")).cast("long")


def _planned(docs: DataFrame, key: str, source: str, text: str, weights: Sequence[float], wanted: float,
             max_epochs: float, seed: int) -> tuple[DataFrame, DataFrame]:
    draw = _draw(docs, key, text, seed)
    sized = docs.select(docs[key].alias("key"), docs[source].alias("source"), word_count(text).alias("size"),
                        draw.alias("draw"), F.shiftright(draw, SLICE_SHIFT).alias("slice")).checkpoint()
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = _cuts(sized, water_fill(sizes, weights, wanted, max_epochs).checkpoint()).checkpoint()
    # New column identities, as the plan is joined to the rows it was made from.
    plan = plan.select(*[F.col(c).alias(c) for c in plan.columns])
    return sized, bounded_broadcast(plan, max_bytes=32 << 20)


def mix_plan(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
             weights: Sequence[float] = (3, 1, 2), wanted: float = 1.5, max_epochs: float = 2,
             seed: int = 17) -> DataFrame:
    """Rows ``(key, size, source_size, target, copies)``: how often the mix takes each document.

    Sizes are words. The same rows, parameters and seed give the same plan. Rows that
    are equal in key and text are taken together. Empty sources have target 0.
    """
    sized, plan = _planned(docs, key, source, text, weights, wanted, max_epochs, seed)
    return (sized.join(plan, sized["source"].eqNullSafe(plan["source"]))
            .select(sized["key"].alias(key), "size", "source_size", "target",
                    _copies(sized["draw"], plan).alias("copies")))


def mix(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
        weights: Sequence[float] = (3, 1, 2), wanted: float = 1.5, max_epochs: float = 2,
        seed: int = 17) -> DataFrame:
    """The mixed documents: every row as often as ``mix_plan`` takes it, with all its columns."""
    _, plan = _planned(docs, key, source, text, weights, wanted, max_epochs, seed)
    copies = F.array_repeat(F.lit(0), _copies(_draw(docs, key, text, seed), plan).cast("int"))
    return (docs.join(plan, docs[source].eqNullSafe(plan["source"]))
            .select(*[docs[c] for c in docs.columns], F.explode(copies).alias("copy of row"))
            .drop("copy of row"))
