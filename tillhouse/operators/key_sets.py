"""Filter a large table by a set of keys without shuffling the whole table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.session import materialize

MAX_BROADCAST_BYTES = 32 << 20
MAX_LISTED_KEYS = 300
MAX_FILTER_WORDS = 1 << 20

_KEYS_PER_WORD = 4
_ROW_OVERHEAD_BYTES = 32

LayoutTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class KeySet:
    """Materialized ``rows`` that are unique on ``keys``, with statistics collected during the write.

    The keys are broadcast if their estimated size is at most ``MAX_BROADCAST_BYTES``. Otherwise a Bloom filter of
    at most ``MAX_FILTER_WORDS`` words is broadcast, and only the rows that pass it go through a shuffle join.
    """

    rows: DataFrame
    keys: list[str]
    count: int
    size: int
    lowest: object
    highest: object

    @classmethod
    def of(cls, rows: DataFrame, *keys: str) -> KeySet:
        """Build a set from the distinct keys in ``rows``, dropping keys that contain a null."""
        return cls.of_unique(rows.select(*keys).dropna().distinct(), *keys)

    @classmethod
    def of_unique(cls, rows: DataFrame, *keys: str) -> KeySet:
        """Build a set from rows that are already unique on ``keys``, keeping all columns."""
        observation = Observation()
        key_bytes_sql = " + ".join(f"octet_length(string({key}))" for key in keys)
        metrics = (
            "count(1) AS count",
            f"ifnull(sum({key_bytes_sql} + {_ROW_OVERHEAD_BYTES}), 0) AS size",
            f"min({keys[0]}) AS lowest",
            f"max({keys[0]}) AS highest",
        )
        return cls(
            materialize(rows.observe(observation, *map(F.expr, metrics)), "keys"),
            list(keys),
            **observation.get,
        )

    @classmethod
    def missing(cls, rows: DataFrame, table: DataFrame, key: str) -> KeySet:
        """Return the keys in ``rows`` but not in ``table``, with ``is_missing`` set to true. Only keys are shuffled."""
        flagged = (
            rows.selectExpr(key, "true AS is_missing")
            .union(table.selectExpr(key, "false"))
            .dropna()
        )
        return cls.of_unique(
            flagged.groupBy(key)
            .agg(F.min("is_missing").alias("is_missing"))
            .filter("is_missing"),
            key,
        )

    @property
    def is_small(self) -> bool:
        """Whether the set is small enough to broadcast, so that joins need no shuffle."""
        return self.size <= MAX_BROADCAST_BYTES

    def subset(self, condition: Column) -> KeySet:
        """Return the keys whose rows match ``condition``. Large sets are remeasured, as the result may be broadcastable."""
        rows = self.rows.filter(condition).select(self.keys)
        return (
            replace(self, rows=rows)
            if self.is_small
            else KeySet.of_unique(rows, *self.keys)
        )

    def among(self, table: DataFrame, clustered: bool = False) -> DataFrame:
        """Return the rows of ``table`` whose key is in the set (semi join).

        A range predicate on the first key column is pushed down to the scan. If the files are ``clustered`` by that
        column and there are few keys, an IN list is used instead, so one old key doesn't defeat file skipping.
        """
        candidates = self.perhaps_among(table, clustered)
        return candidates if self.is_small else self._matching(candidates)

    def perhaps_among(self, table: DataFrame, clustered: bool = False) -> DataFrame:
        """Like :meth:`among`, but without a shuffle. A large set also returns all rows of false-positive keys."""
        if self.count == 0:
            return table.limit(0)
        predicate = F.col(self.keys[0]).between(self.lowest, self.highest)
        if clustered and self.count <= MAX_LISTED_KEYS:
            predicate = F.col(self.keys[0]).isin(
                {value for (value,) in self.rows.select(self.keys[0]).collect()}
            )
        return (
            self._matching(table.filter(predicate))
            if self.is_small
            else self._candidates(table.filter(predicate))
        )

    def outside(
        self, table: DataFrame, apply_layout: LayoutTransform | None = None
    ) -> DataFrame:
        """Anti-join ``table`` to the set, passing any shuffled rows through ``apply_layout``."""
        if self.count == 0:
            return table
        unmatched = self._candidates(table).join(
            self._join_side(self.keys), self.keys, "left_anti"
        )
        return self._with_ruled_out(unmatched, table, apply_layout).select(
            table.columns
        )

    def attached(
        self, table: DataFrame, apply_layout: LayoutTransform | None = None
    ) -> DataFrame:
        """Left-join ``table`` to the set, adding the set's non-key columns.

        Any shuffled rows are passed through ``apply_layout``.
        """
        joined = self._candidates(table).join(
            self._join_side(self.rows.columns), self.keys, "left"
        )
        return self._with_ruled_out(joined, table, apply_layout)

    def _matching(self, table: DataFrame) -> DataFrame:
        return table.join(self._join_side(self.keys), self.keys, "left_semi").select(
            table.columns
        )

    def _join_side(self, columns: list[str]) -> DataFrame:
        """Select ``columns`` with a join hint. IDs compress so well that Spark would otherwise broadcast millions."""
        return self.rows.select(columns).hint("broadcast" if self.is_small else "merge")

    def _candidates(self, table: DataFrame) -> DataFrame:
        return table if self.is_small else self._filtered(table, "left_semi")

    def _with_ruled_out(
        self, rows: DataFrame, table: DataFrame, apply_layout: LayoutTransform | None
    ) -> DataFrame:
        if self.is_small:
            return rows
        rows = apply_layout(rows) if apply_layout else rows
        return rows.unionByName(
            self._filtered(table, "left_anti"), allowMissingColumns=True
        )

    def _filtered(self, table: DataFrame, how: str) -> DataFrame:
        word_index, bitmask = self._place_in_filter()
        might_contain = (word_index == F.col("_word")) & (
            bitmask.bitwiseAND(F.bitwise_not("_bits")) == 0
        )
        return table.join(F.broadcast(self._filter), might_contain, how)

    @cached_property
    def _filter(self) -> DataFrame:
        word_index, bitmask = self._place_in_filter()
        return materialize(
            self.rows.groupBy(word_index.alias("_word")).agg(
                F.bit_or(bitmask).alias("_bits")
            ),
            "filter",
        )

    def _place_in_filter(self) -> tuple[Column, Column]:
        """Return the index of a key's 64-bit Bloom filter word and the mask of the three bits it sets."""
        hash_sql = f"xxhash64({', '.join(f'string({key})' for key in self.keys)})"
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
        return F.expr(
            f"pmod({hash_sql}, {min(self.count // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)})"
        ), F.expr(mask_sql)
