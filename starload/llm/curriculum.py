"""Mixing sources to target weights that change over the training run.

A source's weight follows a schedule over training time, given at equally
spaced times with straight lines between. Its integral is the source's share of
the mix; the share of it that has passed by some time is the source's cumulative
demand. Documents stand in a fixed pseudo-random order in their source, and the
time at which the demand reaches the words before a document is its training
position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starload.llm.columns import WORD, apart, free_name, without

Schedule = Sequence[float]

#: Parts of a source whose sizes are summed to find how far a partial pass goes.
_PARTS = 4096


def schedule_areas(schedule: Schedule) -> list[float]:
    """The integral of a schedule up to each of its times, over a run of length 1."""
    areas, step = [0.0], 1 / (len(schedule) - 1)
    for a, b in zip(schedule, schedule[1:], strict=False):
        areas.append(areas[-1] + (a + b) / 2 * step)
    return areas


def time_of_demand(schedule: Schedule, share: Column) -> Column:
    """The time by which ``share`` (0 to 1) of a schedule's integral has passed."""
    areas, step = schedule_areas(schedule), 1 / (len(schedule) - 1)
    area = share * areas[-1]
    time = F.lit(1.0)
    for i in reversed(range(len(schedule) - 1)):
        start, slope = schedule[i], (schedule[i + 1] - schedule[i]) / step
        rest = F.greatest(area - areas[i], F.lit(0.0))
        if slope:
            inside = (F.sqrt(F.greatest(start * start + 2 * slope * rest, F.lit(0.0))) - start) / slope
        else:
            inside = rest / start if start else F.lit(0.0)
        time = F.when(area <= areas[i + 1], i * step + inside).otherwise(time)
    return F.least(F.greatest(time, F.lit(0.0)), F.lit(1.0))


def source_targets(sources: DataFrame, weights: Sequence[float], budget: float, most: float) -> DataFrame:
    """``source, source_size`` with ``kind`` (which weight it takes) and ``target``.

    Sources take the weights in turn, in code point order with null last. They
    share ``budget`` times all sizes by weight; a target stops at ``most`` times
    its source's size and the others take up the excess. With sources sorted by
    the level at which they fill up, the common level is the highest that any
    prefix of full sources leaves for the rest, so no repeated passes are needed.
    There is one row per source here, not per document.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_level.rowsBetween(0, Window.unboundedFollowing)
    table = F.lit([float(w) for w in weights]).cast("array<double>")
    return (
        sources.withColumn("kind", (F.row_number().over(by_name) - 1) % len(weights))
        .withColumn("weight", F.get(table, F.col("kind")))
        .withColumn("cap", F.col("source_size") * float(most))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything) * float(budget))
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
        .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "kind", "target")
    )


def plan_mix(
    docs: DataFrame, schedules: Sequence[Schedule], budget: float = 1.5, most: int = 2,
    text: str = "text", doc_id: str = "doc_id", source: str = "source",
) -> DataFrame:
    """How often and when the mix takes each document.

    Adds ``size`` (words), ``source_size``, ``target`` (words wanted of the
    source), ``times`` (0 to ``most``) and ``positions`` (a time from 0 to 1 for
    each). Whole documents are taken. Every source is passed over as often as its
    target holds its size; the last, partial pass ends within half of 1/4096 of
    the source, or half a document, of the target. A null or empty text has size
    0; a null source is a source of its own; an empty table gives an empty
    result. One row for each source is broadcast, so there may be up to some
    hundred thousand sources. The same rows always give the same mix. Added
    columns replace input columns of the same names.
    """
    return apart(docs, [text, doc_id, source], lambda used: _plan_mix(used, schedules, budget, most, text, doc_id, source))


def _plan_mix(docs: DataFrame, schedules: Sequence[Schedule], budget: float, most: int, text: str, doc_id: str, source: str) -> DataFrame:
    added = ["size", "source_size", "target", "times", "positions"]
    place_name, source_name = free_name(docs, "place"), free_name(docs, "mix_source")
    places = 1 << 52
    place = F.xxhash64(docs[doc_id], docs[text]).bitwiseAND(F.lit(places - 1))
    size = F.coalesce(F.regexp_count(docs[text], F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(*without(docs, added), docs[source].alias(source_name), size.alias("size"), place.alias(place_name))

    # Documents equal in id and text share a place.
    at_place = sized.groupBy(F.col(source_name).alias("source"), F.col(place_name).alias("spot")).agg(F.sum("size").alias("spot_size"))
    at_place = at_place.withColumn("part", F.floor(F.col("spot") / (places // _PARTS)))
    parts = at_place.groupBy("source", "part").agg(F.sum("spot_size").alias("part_size"))
    sources = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    weights = [schedule_areas(s)[-1] for s in schedules]
    targets = source_targets(sources, weights, budget, most)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    targets = targets.withColumn("passes", passes.cast("int"))

    along = Window.partitionBy("source").orderBy("part")
    middle = F.sum("part_size").over(along) - F.col("part_size") / 2
    ends = (
        parts.withColumn("middle", middle).withColumnRenamed("source", "part_source")
        .join(targets, F.col("part_source").eqNullSafe(F.col("source")))
        .groupBy("source", "source_size", "kind", "target", "passes")
        .agg(F.max(F.when(F.col("middle") < F.col("target") - F.col("passes") * F.col("source_size") - 1e-6, F.col("part") + 1)).alias("part_end"))
        .select(
            F.col("source").alias("mix_key"), "source_size", "kind", "target", "passes",
            (F.coalesce("part_end", F.lit(0)) * (places // _PARTS)).alias("end"),
        )
    )
    # The words before each place: those of earlier parts, and those before it in its own.
    starts = parts.select(
        F.col("source").alias("start_source"), F.col("part").alias("start_part"), (F.sum("part_size").over(along) - F.col("part_size")).alias("start"))
    inside = Window.partitionBy("source", "part").orderBy("spot").rowsBetween(Window.unboundedPreceding, -1)
    before = at_place.withColumn("inside", F.coalesce(F.sum("spot_size").over(inside), F.lit(0))).join(
        starts, F.col("source").eqNullSafe(F.col("start_source")) & (F.col("part") == F.col("start_part"))
    ).select(F.col("source").alias("mix_source_key"), F.col("spot").alias("mix_spot"), (F.col("start") + F.col("inside")).alias("mix_before"))
    joined = sized.join(F.broadcast(ends), F.col(source_name).eqNullSafe(F.col("mix_key"))).join(
        before, F.col(source_name).eqNullSafe(F.col("mix_source_key")) & (F.col(place_name) == F.col("mix_spot")))
    times = F.col("passes") + ((F.col(place_name) < F.col("end")) & (F.col("passes") < most)).cast("int")

    def position(turn: Column) -> Column:
        share = F.least((turn * F.col("source_size") + F.col("mix_before")) / F.greatest("target", F.lit(1e-9)), F.lit(1.0))
        at = F.lit(None).cast("double")
        for kind, schedule in enumerate(schedules):
            at = F.when(F.col("kind") == kind, time_of_demand(schedule, share)).otherwise(at)
        return at

    turns = F.filter(F.lit(list(range(most))).cast("array<int>"), lambda i: i < times)
    return joined.select(
        *[F.col(f"`{c}`") for c in sized.columns if c not in (source_name, place_name)],
        "source_size", "target", times.alias("times"), F.transform(turns, position).alias("positions"),
    )


def training_order(planned: DataFrame) -> DataFrame:
    """One row for each time that the mix takes a document, sorted by ``position``."""
    rows = planned.select("*", F.explode("positions").alias("position"))
    return rows.drop("positions", "times").orderBy("position")
