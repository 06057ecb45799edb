"""Quality rules: repetition within a text, and lines that a host repeats everywhere.

Navigation, notices and other boilerplate stand in many documents of one host.
Lines are normalised and hashed, the distinct texts that hold each line are
counted by host, lines above the limit are taken out, and a document that loses
too much of itself is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.columns import apart, free_name, utf8, without

_SPACE = r"[\x20\x09-\x0D]+"
_NOT_SYMBOL = r"[^#*$%&|<>]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once for all its uses."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_window_words(words: Column, width: int = 5) -> Column:
    """Words inside windows of ``width`` words that stand in ``words`` twice or more."""

    def covered(starts: Column) -> Column:
        # Each window adds its words up to the start of the next one.
        new = F.transform(starts, lambda s, k: F.least(F.lit(width), F.coalesce(F.get(starts, k + 1) - s, F.lit(width))))
        return F.aggregate(new, F.lit(0), lambda total, x: total + x)

    def repeated(ranked: Column) -> Column:
        # In order of hash, a repeated window has an equal neighbour.
        again = F.filter(
            ranked,
            lambda w, k: F.coalesce(w["hash"] == F.get(ranked, k - 1)["hash"], F.lit(False))
            | F.coalesce(w["hash"] == F.get(ranked, k + 1)["hash"], F.lit(False)),
        )
        return F.array_sort(F.transform(again, lambda w: w["start"]))

    def count(hashes: Column) -> Column:
        ranked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        found = _let(_let(ranked, repeated), covered)
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), found).otherwise(0)

    starts = F.sequence(F.lit(0), F.size(words) - width)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)]))
    return F.when(F.size(words) > width, _let(hashes, count)).otherwise(0)


def with_text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    A null text counts as an empty one. Added columns replace input columns of
    the same names.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    body = F.coalesce(docs[text], F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
            repeated_window_words(words).alias("n_repeat_words"),
        )

    of_words, of_lines = free_name(docs, "of_words"), free_name(docs, "of_lines")
    counted = docs.select(
        *without(docs, added),
        _let(F.array_remove(F.split(body, _SPACE), ""), counts).alias(of_words),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias(of_lines),
        F.length(F.regexp_replace(body, _NOT_SYMBOL, "")).cast("long").alias("n_symbols"),
    )
    return counted.withColumns(
        {c: F.col(of_words)[c].cast("long") for c in ("n_words", "word_chars", "n_repeat_words")}
        | {"n_dup_lines": F.col(of_lines).cast("long")}
    ).drop(of_words, of_lines)


def _line_hash(line: Column) -> Column:
    """Equal for lines that differ only in case, white space and digits."""
    return F.xxhash64(F.trim(F.lower(F.regexp_replace(line, r"[\x20\x09-\x0D0-9]+", " "))))


def drop_frequent_lines(
    docs: DataFrame, scratch: str, text: str = "text", host: str = "source",
    max_documents: int = 20, max_share: float = 0.001, max_lost: float = 0.5,
) -> DataFrame:
    """Adds ``clean_text``, ``lost_chars`` and ``depleted``.

    A line is frequent on a host if more than ``max_documents`` distinct texts
    of the host hold it, and more than ``max_share`` of them, so that large hosts
    are judged like small ones; exact copies of a text count once. Frequent lines are
    taken out, and a document that loses more than ``max_lost`` of the
    characters in its lines is depleted. Lines without a word are left alone. A
    null text loses nothing and stays null; a null host is a host of its own; an
    empty table gives an empty result. ``scratch`` is a new folder on shared
    storage for the line hashes, so that texts are not read for every step.
    """
    limits = max_documents, max_share, max_lost
    return apart(docs, [text, host], lambda used: _drop_frequent_lines(used, scratch, text, host, *limits))


def _drop_frequent_lines(
    docs: DataFrame, scratch: str, text: str, host: str, max_documents: int, max_share: float, max_lost: float,
) -> DataFrame:
    spark = docs.sparkSession
    text_key, host_key = free_name(docs, "text_key"), free_name(docs, "host_key")
    key = F.unhex(F.md5(utf8(docs[text])))
    lines = F.filter(F.split(docs[text], "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    hashed = F.transform(lines, lambda line: F.struct(_line_hash(line).alias("hash"), F.length(line).alias("chars")))
    (
        docs.where(docs[text].isNotNull())
        .select(docs[host].alias("host"), key.alias("key"), hashed.alias("lines"))
        .groupBy("host", "key").agg(F.first("lines").alias("lines"))
        .write.parquet(scratch)
    )
    texts = spark.read.schema("host string, key binary, lines array<struct<hash: bigint, chars: int>>").parquet(scratch)
    held = texts.groupBy(F.col("host").alias("held_host")).agg(F.count("*").alias("held"))
    frequent = (
        texts.select("host", F.explode(F.array_distinct("lines.hash")).alias("hash"))
        .groupBy("host", "hash").count().where(F.col("count") > max_documents)
        .join(held, F.col("host").eqNullSafe(F.col("held_host"))).where(F.col("count") > F.col("held") * max_share)
        .select(F.col("host").alias("frequent_host"), F.col("hash").alias("frequent_hash"))
    )
    lost = (
        texts.select("host", "key", F.explode("lines").alias("line"))
        .join(frequent, F.col("host").eqNullSafe(F.col("frequent_host")) & (F.col("line.hash") == F.col("frequent_hash")))
        .groupBy(F.col("host").alias("lost_host"), F.col("key").alias("lost_key"))
        .agg(F.sum("line.chars").alias("lost_sum"), F.collect_set("line.hash").alias("lost_lines"))
    )
    total = F.aggregate(F.transform(lines, F.length), F.lit(0), lambda a, b: a + b)
    line_chars = free_name(docs, "line_chars")
    rows = docs.select(
        *without(docs, ["clean_text", "lost_chars", "depleted"]),
        docs[host].alias(host_key), key.alias(text_key), total.alias(line_chars),
    )
    found = rows.join(lost, F.col(host_key).eqNullSafe(F.col("lost_host")) & (F.col(text_key) == F.col("lost_key")), "left")
    rest = F.filter(F.split(F.col(f"`{text}`"), "\n"), lambda line: ~F.array_contains("lost_lines", _line_hash(line)))
    lost_chars = F.coalesce("lost_sum", F.lit(0))
    return found.withColumns({
        "clean_text": F.when(F.col("lost_lines").isNull(), F.col(f"`{text}`")).otherwise(F.array_join(rest, "\n")),
        "lost_chars": lost_chars,
        "depleted": lost_chars > F.coalesce(F.col(line_chars), F.lit(0)) * max_lost,
    }).drop(host_key, text_key, line_chars, "lost_host", "lost_key", "lost_sum", "lost_lines")
