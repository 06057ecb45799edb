"""Training dialogues from every speaker's point of view.

A conversation between several people is rendered once for each of them. That
speaker's turns are the assistant's and are trained on; everybody else's are
user turns that carry the speaker's name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starload.session import scratch_folder

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def _plain(text: Column) -> Column:
    """Text that cannot be taken for the markers between turns."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _in_parts(turns: DataFrame, most: int) -> DataFrame:
    """``turns`` with ``part``, and with ``copies``: how many equal rows of the part the row stands for.

    Turns with and without a number are counted apart. Only where there are more
    than ``most`` of them in a conversation are they sorted, in blocks of one
    task each, and numbered from the sums of the blocks before. Equal rows are
    one row with a count there, so a block doesn't grow with them.
    """
    spark, order = turns.sparkSession, ["turn", "who", "text"]
    turns = turns.withColumn("run", F.struct("id", F.isnull("turn").alias("unnumbered")))
    long_path, blocks_path = scratch_folder(spark, "long-runs"), scratch_folder(spark, "turn-blocks")
    turns.groupBy("run").count().where(F.col("count") > most).select(F.col("run").alias("long_run")).write.parquet(long_path)
    long = spark.read.parquet(long_path)
    is_long = F.col("run") == F.col("long_run")
    counted = turns.join(long, is_long, "left_semi").groupBy("run", *order).agg(F.count("*").alias("n"))
    counted.repartitionByRange("run", *order).withColumn("block", F.spark_partition_id()).write.parquet(blocks_path)

    blocks = spark.read.parquet(blocks_path)
    earlier = Window.partitionBy("run").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = blocks.groupBy("run", "block").agg(F.sum("n").alias("in_block"))
    starts = sums.select("run", "block", F.coalesce(F.sum("in_block").over(earlier), F.lit(0)).alias("before"))
    along = Window.partitionBy("run", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = blocks.withColumn("end", F.sum("n").over(along)).join(starts, ["run", "block"]).withColumn("end", F.col("before") + F.col("end"))
    start = F.col("end") - F.col("n")
    parts = F.sequence(F.floor(start / most), F.floor((F.col("end") - 1) / most))
    cut = placed.withColumn("k", F.explode(parts)).withColumn(
        "copies", F.least("end", (F.col("k") + 1) * most) - F.greatest(start, F.col("k") * most))

    def numbered(rows: DataFrame, k: Column, copies: Column) -> DataFrame:
        part = F.when(F.col("run")["unnumbered"], -1 - k).otherwise(k).cast("long")
        return rows.select(F.col("run")["id"].alias("id"), *order, part.alias("part"), copies.cast("int").alias("copies"))

    return numbered(turns.join(long, is_long, "left_anti"), F.lit(0), F.lit(1)).unionByName(numbered(cut, F.col("k"), F.col("copies")))


def rotate_perspectives(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text",
    narrators: Sequence[str] = ("system",), turns_per_part: int = 256,
) -> DataFrame:
    """One row for each conversation, participant and part of the dialogue.

    Returns the conversation's id, ``perspective`` (the speaker rendered as the
    assistant), ``part``, ``n_turns``, ``dialogue`` and ``mask``: the character
    spans (``start`` from 0, ``end`` exclusive) to train on, each a turn of the
    assistant with its closing marker. Narrators, such as a system prompt, are
    rendered under their own role and get no perspective.

    Turns stand in order of their number; those with equal numbers in order of
    speaker and text, repeated rows included. A dialogue is cut into parts of
    ``turns_per_part`` turns, so one endless conversation is spread over many
    rows; turns without a number form the last parts (-1, -2, ...). The
    narrators' turns that open the first part, such as a system prompt, open all
    others too; ``n_turns`` doesn't count these repeats. A null
    speaker takes part as ``unknown``, a null text is an empty turn, and a null
    conversation id is one conversation. A conversation of narrators only gives
    no row.
    """
    who = F.coalesce(turns[speaker].cast("string"), F.lit("unknown"))
    plain = turns.select(
        turns[conversation].alias("id"), who.alias("who"), turns[turn].alias("turn"), turns[text].alias("text"),
    )
    people = plain.where(~F.col("who").isin(list(narrators))).select(F.col("id").alias("person_id"), F.col("who").alias("perspective")).distinct()
    rows = F.array_sort(F.collect_list(F.struct("turn", "who", "text", "copies")))
    repeated = F.flatten(F.transform(rows, lambda t: F.array_repeat(t, t["copies"])))
    parts = _in_parts(plain, turns_per_part).groupBy("id", "part").agg(repeated.alias("turns"))

    first_speaker = F.array_position(F.transform("turns", lambda t: ~t["who"].isin(list(narrators))), True).cast("int")
    opening = F.slice("turns", F.lit(1), F.when(first_speaker > 0, first_speaker - 1).otherwise(F.size("turns")))
    first = parts.where("part IN (0, -1)").groupBy(F.col("id").alias("opened_id")).agg(F.max(F.struct("part", opening.alias("turns"))).alias("first"))
    opened = parts.join(first.where(F.size("first.turns") > 0), F.col("id").eqNullSafe(F.col("opened_id")), "left").withColumn("n_turns", F.size("turns"))
    later = F.col("part") != F.col("first.part")
    opened = opened.withColumn("turns", F.when(later, F.concat("first.turns", "turns")).otherwise(F.col("turns")))
    seen = opened.join(people, F.col("id").eqNullSafe(F.col("person_id")))

    def piece(t: Column) -> Column:
        own = t["who"] == F.col("perspective")
        head = (
            F.when(own, F.lit("assistant")).when(t["who"].isin(list(narrators)), t["who"])
            .otherwise(F.concat(F.lit("user name="), F.regexp_replace(_plain(t["who"]), r"\s+", "_")))
        )
        return F.struct(
            F.concat(F.lit(OPEN), head, F.lit("\n")).alias("head"),
            F.concat(_plain(t["text"]), F.lit(CLOSE)).alias("body"), own.alias("own"),
        )

    pieces = seen.withColumn("pieces", F.transform("turns", piece))
    lengths = F.transform("pieces", lambda p: F.length(p["head"]) + F.length(p["body"]))
    # Where each piece ends, from the lengths of those up to it.
    ends = F.aggregate(
        lengths, F.array().cast("array<int>"),
        lambda done, n: F.concat(done, F.array(F.coalesce(F.element_at(F.concat(F.array(F.lit(0)), done), -1), F.lit(0)) + n)),
    )
    spans = F.transform(
        F.arrays_zip("pieces", "ends"),
        lambda z: F.struct((z["ends"] - F.length(z["pieces"]["body"])).alias("start"), z["ends"].alias("end"), z["pieces"]["own"].alias("own")),
    )
    own = F.transform(F.filter(spans, lambda s: s["own"]), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    return pieces.withColumn("ends", ends).select(
        F.col("id").alias(conversation), "perspective", "part", "n_turns",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("dialogue"),
        own.alias("mask"),
    )
