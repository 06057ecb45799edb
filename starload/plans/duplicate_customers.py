"""Customer records that probably describe the same company.

Names are alike if a few typing errors turn one into the other. Comparing all
pairs of names would take the square of their number, so each name is listed
under what is left of it when two characters are struck out. Names within two
errors of each other share such a remainder, wherever the errors are, while a
common first word such as "supermercado" alone brings no names together.
Remainders that differ only in spaces or in the order of their vowels count as
one, which leaves about a third of them. The names that they bring together are
compared as written.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starload.operators.components import connected_components

#: Single-character insertions, removals or replacements between alike names.
MOST_ERRORS = 2
#: Shorter names are too easily alike by chance.
SHORTEST_NAME = 10
#: Characters at either end of a long name that its remainders are made of.
_END = 20
_NAMES_PER_TASK = 2000


@F.pandas_udf(StringType())
def _decomposed(texts: pd.Series) -> pd.Series:
    return pd.Series([t if t is None else unicodedata.normalize("NFD", t) for t in texts], dtype=object)


def comparable_name(name: Column) -> Column:
    """A name in lower case, without accents, its words and numbers one space apart."""
    plain = F.regexp_replace(_decomposed(F.lower(name)), r"\p{M}+", "")
    return F.trim(F.regexp_replace(plain, r"[^\p{L}\p{Nd}]+", " "))


def remainders(names: DataFrame) -> DataFrame:
    """``first`` with ``rest``, a hash of what is left of ``name`` when up to two characters are struck out.

    Spaces and the order of vowels don't count. Other characters keep their
    order, else ever more names that aren't alike would meet as names are added.
    Only the first and last characters of a long name are used, so that a name
    has at most 861 rows, and usually about 130. Names within two errors of each
    other share one.
    """
    name = F.col("name")
    ends = F.when(F.length(name) > 2 * _END, F.concat(F.left(name, F.lit(_END)), F.right(name, F.lit(_END)))).otherwise(name)
    vowels = F.array_join(F.array_sort(F.split(F.regexp_replace(ends, "[^aeiou]+", ""), "")), "")
    others = F.regexp_replace(ends, "[aeiou ]+", "")
    # Striking out the spaces put at the end leaves the name whole, or less one character.
    text = names.select("first", F.concat(vowels, others, F.lit(" " * MOST_ERRORS)).alias("text"))
    last, i, j = F.length("text"), F.col("i"), F.col("j")

    def differs(at: Column) -> Column:
        return F.substring("text", at, F.lit(1)) != F.substring("text", at - 1, F.lit(1))

    # Of equal characters side by side it doesn't matter which are struck out, so the first are.
    struck = text.select("*", F.explode(F.sequence(F.lit(1), last - 1)).alias("i")).where((i == 1) | differs(i))
    struck = struck.select("*", F.explode(F.sequence(i + 1, last)).alias("j")).where((j == i + 1) | differs(j))
    kept = F.concat(F.substring("text", 1, i - 1), F.substring("text", i + 1, j - i - 1), F.substring("text", j + 1, last))
    return struck.select("first", F.xxhash64(F.rtrim(kept)).alias("rest"))


def duplicate_customers(records: DataFrame, scratch: str) -> DataFrame:
    """Groups of two or more records whose names are linked by a chain of alike names.

    ``records`` has the text columns ``record`` and ``legal_name``. Returns
    ``record``, ``group_id`` (the group's smallest record) and ``n_records``.
    Records without a name, or with one of fewer than ten characters once it is
    made comparable, are in no group. Equal names are compared once, however many
    records have them. ``scratch`` is a new folder on shared storage.
    """
    spark = records.sparkSession
    named = records.select("record", comparable_name(F.col("legal_name")).alias("name"))
    named.where(F.length("name") >= SHORTEST_NAME).write.parquet(f"{scratch}/named")
    named = spark.read.parquet(f"{scratch}/named")
    named.groupBy("name").agg(F.min("record").alias("first")).write.parquet(f"{scratch}/names")
    names = spark.read.parquet(f"{scratch}/names")

    # A name takes hundreds of times its size from here on, so few of them make a task.
    listed = remainders(names.repartition(names.count() // _NAMES_PER_TASK + 1))
    # Spark takes the lists to be as small as the names, and would broadcast them.
    met = listed.toDF("a", "rest").join(listed.toDF("b", "rest").hint("merge"), "rest").where("a < b").select("a", "b").distinct()
    compared = met.join(names.toDF("name_a", "a"), "a").join(names.toDF("name_b", "b"), "b")
    alike = compared.where(F.levenshtein("name_a", "name_b", MOST_ERRORS) >= 0).select("a", "b")

    roots = connected_components(alike, f"{scratch}/links").toDF("first", "root")
    grouped = named.join(names.join(roots, "first", "left"), "name").select("record", F.coalesce("root", "first").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("n_records")).where("n_records > 1")
    return grouped.join(sizes, "group_id").select("record", "group_id", "n_records")
