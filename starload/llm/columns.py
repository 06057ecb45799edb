"""Helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: The column that holds those an operator doesn't use.
_OTHERS = "other_columns"
_SPACE_BYTE = re.compile(rb"[\x20\x09-\x0D]")


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def without(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """The columns of ``df`` except those an operator is about to add.

    An added column replaces an input column of the same name (in any case).
    """
    added = {n.lower() for n in names}
    return [df[quoted(c)] for c in df.columns if c.lower() not in added]


def free_name(df: DataFrame, base: str) -> str:
    """A column name near ``base`` that ``df`` does not use."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def apart(df: DataFrame, used: Iterable[str], change: Callable[[DataFrame], DataFrame], keep: bool = True) -> DataFrame:
    """``change(df)`` where ``change`` sees only the columns ``used``.

    The others ride along in one column, so none can clash with a name that
    ``change`` uses inside. The columns that it adds come last and replace others
    of the same name; without ``keep`` they are left out.
    """
    used = [c for c in df.columns if c in set(used)]
    others = [c for c in df.columns if c not in used]
    done = change(df.select(*[df[quoted(c)] for c in used], F.struct(F.lit(0).alias("col1"), *[df[quoted(c)].alias(f"col{i}") for i, c in enumerate(others, 2)]).alias(_OTHERS)))
    added = [c for c in done.columns if c not in used and c != _OTHERS] if keep else []
    replaced = {c.lower() for c in added}
    fields = {c: F.col(_OTHERS)[f"col{i}"] for i, c in enumerate(others, 2)}
    return done.select(*[fields.get(c, F.col(quoted(c))).alias(c) for c in df.columns if c.lower() not in replaced], *added)


def utf8(text: Column) -> Column:
    """The text's UTF-8 bytes; a null text has none."""
    return F.coalesce(text.cast("binary"), F.lit(b""))


def word_blocks(data: bytes, size: int = 1 << 22) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text, in lists of a few megabytes of text each.

    So the memory for a very long text stays bounded, but for the text itself.
    """
    start = 0
    while start < len(data):
        space = _SPACE_BYTE.search(data, start + size)
        end = space.start() if space else len(data)
        yield data[start:end].split()
        start = end
