"""Fuzzy matching of strings within one edit of each other, without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import edges_by_shared_token
from tillhouse.operators.key_sets import KeySet
from tillhouse.session import materialize


def edges_by_single_edit(
    df: DataFrame, node_col: str, block_col: str, text_col: str, min_length: int
) -> DataFrame:
    """Return edges between nodes in the same block whose strings differ by a single edit.

    An edit is a substitution, insertion, deletion or adjacent transposition. The longer string must have at least
    ``min_length`` characters. Each string is indexed by wildcard patterns that mask an edit at each position. Two
    strings share a pattern if and only if they are at most one edit apart, so the cost scales with string length
    rather than the number of pairs in a block. An edit leaves one half of a string intact, so patterns are only
    generated where another node in the block shares the intact half.
    """
    texts = _filter_multivalued_groups(
        df.select(node_col, block_col, text_col), [block_col], text_col
    )
    halves = texts.select("*", F.inline(_half_blocking_keys(F.col(text_col)))).filter(
        F.col("width") >= min_length
    )
    shared_halves = _filter_multivalued_groups(
        halves, [block_col, "width", "first_place", "half"], node_col
    )
    patterns = (
        materialize(
            shared_halves.filter("first_place <= last_place")
            .drop("half")
            .hint("rebalance"),
            "halves",
        )
        .withColumn("place", F.explode(F.sequence("first_place", "last_place")))
        .select(
            node_col,
            block_col,
            F.explode(
                _edit_patterns(F.col(text_col), F.col("place"), F.col("width"))
            ).alias("pattern"),
        )
        .filter("pattern IS NOT NULL")
    )
    # Force a sort-merge join: Spark's size estimate ignores the rows added by explode, so it would broadcast them all.
    return edges_by_shared_token(
        patterns.hint("merge"), node_col, ["pattern", block_col]
    )


def _filter_multivalued_groups(
    df: DataFrame, group_cols: list[str], value_col: str
) -> DataFrame:
    """Keep groups with multiple distinct values. Groups are keyed by a compact hash, so collisions may keep extra rows."""
    hashed = df.withColumn("_group", F.xxhash64(*group_cols))
    group_flags = hashed.groupBy("_group").agg(
        (F.min(F.xxhash64(value_col)) < F.max(F.xxhash64(value_col))).alias("varies")
    )
    return (
        KeySet.of_unique(group_flags.filter("varies").select("_group"), "_group")
        .among(hashed)
        .drop("_group")
    )


def _half_blocking_keys(text: Column) -> Column:
    """Return each ``half`` of the string with the range of edit positions that leave it intact.

    Covers patterns of the same length as the string and patterns one character longer.
    """

    def build_key(
        width: Column, substring: Column, first_pos: Column, last_pos: Column
    ) -> Column:
        edit_range = first_pos.alias("first_place"), last_pos.alias("last_place")
        return F.struct(width.alias("width"), substring.alias("half"), *edit_range)

    def build_keys_for_width(width: Column) -> list[Column]:
        prefix_len = F.shiftright(width - 1, 1)
        suffix = F.right(text, width - prefix_len - 1)
        return [
            build_key(width, F.left(text, prefix_len), prefix_len + 1, width),
            build_key(width, suffix, F.lit(1), prefix_len),
        ]

    return F.array(
        *build_keys_for_width(F.length(text)), *build_keys_for_width(F.length(text) + 1)
    )


def _edit_patterns(text: Column, position: Column, width: Column) -> Column:
    def get_suffix(offset: int) -> Column:
        return F.substr(text, position + offset)

    prefix = F.left(text, position - 1)
    wildcard = F.lit("*")
    sorted_pair = F.sort_array(
        F.array(F.substring(text, position, 1), F.substring(text, position + 1, 1))
    )
    substitution = F.xxhash64(prefix, wildcard, get_suffix(1))
    insertion = F.xxhash64(prefix, wildcard, get_suffix(0))
    transposition = F.when(
        position < width, F.xxhash64(prefix, sorted_pair, get_suffix(2))
    )
    return F.when(width > F.length(text), F.array(insertion)).otherwise(
        F.array(substitution, transposition)
    )
