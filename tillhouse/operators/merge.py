"""Finding what a source changes in a table with one row per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
STALE = "stale"


def differences(
    stored: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    rank: Callable[[str], Column] | None = None,
    complete: bool = False,
) -> DataFrame:
    """The ``old`` and the ``new`` row, as structs, and the ``action`` for each key on which the two tables differ.

    Both have one row per key, and no key is null. They are compared in the source's columns, with null equal to null.
    A key is 'inserted', 'updated', or 'stale' if the stored row stays because it outranks the source's. ``rank``
    gives the rank of the row in the struct column that it is called with; without it the source always wins. Only
    if the source is ``complete`` are the keys that it lacks 'deleted'.
    """
    old = stored.selectExpr(*keys, "struct(*) AS old")
    new = source.selectExpr(*keys, "struct(*) AS new")
    action = (
        F.when(F.isnull("old"), INSERTED)
        .when(F.isnull("new"), DELETED)
        .when(rank("old") > rank("new") if rank else F.lit(False), STALE)
        .otherwise(UPDATED)
    )
    equal = " AND ".join(f"old.{name} <=> new.{name}" for name in source.columns)
    pairs = new.join(old, list(keys), "full" if complete else "left")
    return pairs.filter(f"NOT ({equal})").select("old", "new", action.alias("action"))
