"""Staging: validate raw rows, deduplicate the valid rows by key, and record every rule violation.

A rule can pass, fail, or evaluate to null because its input is missing or unparseable. A row is valid only if it
has a key and passes every rule, so a row with a null result and no failures is neither clean nor rejected. The
row count reconciliation in :mod:`tillhouse.quality.loads` counts such rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from copy import copy
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.hashing import json_object, record_hash
from tillhouse.functions.rules import KNOWN_CURRENCIES, is_valid_email
from tillhouse.functions.values import TIME, utc_now, timestamp_ntz_literal
from tillhouse.operators.joins import lookup
from tillhouse.operators.key_sets import KeySet
from tillhouse.operators.rows import (
    detect_hot_keys,
    deduplicate_by_rank,
    preaggregate_hot_keys,
)
from tillhouse.plans.audit import LoadResult
from tillhouse.plans.keyed_tables import KeyedTable
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import (
    CUSTOMERS,
    LINEAGE_COLUMNS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    RETURNS,
    Feed,
)
from tillhouse.sources.warehouse import Change, Layout, Warehouse

REJECTS = "rejected_records"

# Staged feeds in dependency order, each mapped to the parent feeds it references.
PARENTS = {
    CUSTOMERS: (),
    PRODUCTS: (),
    ORDERS: (CUSTOMERS,),
    ORDER_ITEMS: (ORDERS, PRODUCTS),
    RETURNS: (ORDER_ITEMS,),
}
STAGED_FEEDS = tuple(PARENTS)

REJECTS_LAYOUT = Layout(partition_by="source_table")
_EXACT_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class ValidationRule:
    """A rejection reason, its failure condition, and the non-key fields to include in the reject payload.

    A ``curable`` rule fails only until the parent row or date referenced by its field arrives.
    """

    reason: str
    broken: Column
    fields: tuple[str, ...] = ()
    curable: bool = False


def get_validation_rules(feed: Feed, today: date) -> list[ValidationRule]:
    """Return a feed's rules. Reasons are stored with the rejects, and consumers match on their exact text."""
    if feed is CUSTOMERS:
        return [
            ValidationRule(
                "customer_id is NULL",
                F.isnull("customer_id"),
                ("first_name", "last_name", "email"),
            ),
            ValidationRule(
                "invalid email format",
                F.isnotnull("customer_id") & ~is_valid_email(F.col("email")),
                ("email",),
            ),
        ]
    if feed is PRODUCTS:
        return [
            ValidationRule(
                "list_price is negative", feed.value("list_price") < 0, ("list_price",)
            ),
            ValidationRule(
                "unit_cost is negative", feed.value("unit_cost") < 0, ("unit_cost",)
            ),
            ValidationRule("category is NULL", F.isnull("category")),
        ]
    if feed is ORDERS:
        return [
            ValidationRule("customer_id is NULL", F.isnull("customer_id")),
            ValidationRule(
                "order_date is in the future",
                feed.value("order_date") > F.lit(today),
                ("order_date",),
                curable=True,
            ),
            ValidationRule(
                "unknown currency",
                ~F.col("currency").isin(*KNOWN_CURRENCIES),
                ("currency",),
            ),
            _foreign_key_rule(
                CUSTOMERS, "customer_id not found in CUSTOMERS_CLEAN", unless_null=True
            ),
        ]
    if feed is ORDER_ITEMS:
        return [
            ValidationRule(
                "quantity is <= 0", feed.value("quantity") <= 0, ("quantity",)
            ),
            ValidationRule(
                "unit_price is negative", feed.value("unit_price") < 0, ("unit_price",)
            ),
            _foreign_key_rule(ORDERS, "order_id not found in ORDERS_CLEAN"),
            _foreign_key_rule(PRODUCTS, "product_id not found in PRODUCTS_CLEAN"),
        ]
    if feed is RETURNS:
        return [
            ValidationRule(
                "return_quantity is <= 0",
                feed.value("return_quantity") <= 0,
                ("return_quantity",),
            ),
            ValidationRule(
                "refund_amount is negative",
                feed.value("refund_amount") < 0,
                ("refund_amount",),
            ),
            _foreign_key_rule(
                ORDER_ITEMS, "order_item_id not found in ORDER_ITEMS_CLEAN"
            ),
        ]
    raise ValueError(f"the feed {feed.name} is not staged")


def _foreign_key_rule(
    parent: Feed, reason: str, unless_null: bool = False
) -> ValidationRule:
    missing = F.isnull(_parent_match_column(parent))
    return ValidationRule(
        reason,
        F.isnotnull(parent.key) & missing if unless_null else missing,
        (parent.key,),
        curable=True,
    )


def _parent_match_column(parent: Feed) -> str:
    """Return the name of the marker column that is null when a row has no match in the parent's clean table."""
    return f"in_{parent.clean_table}"


class ValidatedFeed:
    """A feed's raw rows, validated against its rules and the clean rows of its parents.

    ``parents`` has one row per clean key of each parent feed. Any additional parent columns are passed through
    to the clean rows, which avoids a second join.
    """

    def __init__(
        self, feed: Feed, raw: DataFrame, parents: Mapping[Feed, DataFrame], today: date
    ) -> None:
        self.feed = feed
        self.rules = get_validation_rules(feed, today)
        self._carried = []
        self.rows = self._with_parents(feed.text(raw), parents)

    @property
    def is_valid(self) -> Column:
        return reduce(
            and_, (~rule.broken for rule in self.rules), F.isnotnull(self.feed.key)
        )

    @property
    def is_rejected(self) -> Column:
        return reduce(or_, (rule.broken for rule in self.rules))

    def rejects(self) -> DataFrame:
        """Return one reject per raw row and violated rule, computed in a single pass.

        A row's first reject also stores the full row as ``raw_record``, so it can be revalidated once the id or
        date in a reject's ``awaits`` column arrives.
        """
        key = self.feed.key

        def build_violation(rule: ValidationRule) -> Column:
            dependency = (
                F.col(rule.fields[0]) if rule.curable else F.lit(None).cast("string")
            ).alias("awaits")
            return F.when(
                rule.broken,
                F.struct(
                    F.lit(rule.reason), json_object([key, *rule.fields]), dependency
                ),
            )

        violations = F.posexplode(
            F.array_compact(F.array(*map(build_violation, self.rules)))
        ).alias("place", "finding")
        raw_json = F.to_json(F.struct(*self.feed.raw_columns), _EXACT_TIMES)
        return (
            self.rows.filter(self.is_rejected)
            .select("*", violations)
            .select(
                "batch_id",
                F.lit(self.feed.audit_name).alias("source_table"),
                _record_key(self.feed).alias("record_key"),
                F.col("finding.col1").alias("rejection_reason"),
                F.col("finding.col2").alias("record_payload"),
                "finding.awaits",
                F.when(F.col("place") == 0, raw_json).alias("raw_record"),
            )
        )

    def ranked(self, *columns: str) -> DataFrame:
        """Return the valid rows, still as strings, with a ``rank`` struct that orders the rows within each key.

        If ``columns`` is given, the struct is truncated after the last of those columns.
        """
        return self._valid().selectExpr(
            "*", f"struct({', '.join(_rank_columns(self.feed, columns))}) AS rank"
        )

    def valid_keys(self) -> DataFrame:
        """Return the key of each valid row, including duplicates."""
        return self.rows.filter(self.is_valid).select(self.feed.key)

    def clean(self, *columns: str) -> DataFrame:
        """Return the highest-ranked valid row per key, typed, with the key and the given columns (default: all).

        Full rows include lineage and keep the original strings of typed values in ``as_written`` to break later ties.
        """
        feed = self.feed
        value_columns = [name for name in columns if name != feed.key]
        if columns and not value_columns and not self._carried:
            return self.valid_keys().distinct()
        rank = _rank_columns(
            feed,
            (
                [*value_columns, *(parent.key for parent in PARENTS[feed])]
                if columns
                else ()
            ),
        )
        deduped_df = self._best(
            self._valid().selectExpr(feed.key, *rank, *self._carried), rank
        )
        if columns:
            return deduped_df.selectExpr(
                *feed.values_sql([feed.key, *value_columns]), *self._carried
            )
        raw_values_sql = f"struct({', '.join(feed.typed_columns)}) AS as_written"
        return deduped_df.selectExpr(
            *feed.values_sql(), *LINEAGE_COLUMNS, raw_values_sql, *self._carried
        )

    def _valid(self) -> DataFrame:
        valid_df = self.rows.filter(self.is_valid)
        return _with_edit_order(valid_df) if self.feed.versioned else valid_df

    def _with_parents(
        self, df: DataFrame, parents: Mapping[Feed, DataFrame]
    ) -> DataFrame:
        for parent in PARENTS[self.feed]:
            self._carried += [
                name for name in parents[parent].columns if name != parent.key
            ]
            df = lookup(
                df,
                parents[parent].withColumn(_parent_match_column(parent), F.lit(True)),
                parent.key,
            )
        return df

    def _best(self, df: DataFrame, rank: list[str]) -> DataFrame:
        return deduplicate_by_rank(df, [self.feed.key], rank)


class PrescannedFeed(ValidatedFeed):
    """A ``ValidatedFeed`` with identical results that prescans the ids, so full rows are shuffled only once.

    Rows are matched against the small set of missing parent keys instead of the full parent tables, so no parent
    columns are passed through. The single shuffle both co-locates each key's rows and range-partitions the output.
    """

    def __init__(
        self, feed: Feed, raw: DataFrame, parents: Mapping[Feed, DataFrame], today: date
    ) -> None:
        self.text = feed.text(raw)
        scan_tasks = (
            partial(KeySet.missing, self.text, parents[parent], parent.key)
            for parent in PARENTS[feed]
        )
        self._missing = run_concurrently(raw.sparkSession, *scan_tasks)
        super().__init__(feed, raw, {}, today)

    def part(self, raw: DataFrame) -> PrescannedFeed:
        """Validate a subset of the same raw rows, reusing the prescanned missing parent keys."""
        subset = copy(self)
        subset.text = self.feed.text(raw)
        subset.rows = self._with_parents(subset.text, {})
        return subset

    def _with_parents(
        self, df: DataFrame, parents: Mapping[Feed, DataFrame]
    ) -> DataFrame:
        for parent, missing_keys in zip(PARENTS[self.feed], self._missing):
            has_parent = F.when(F.isnotnull(parent.key) & F.isnull("is_missing"), True)
            df = (
                missing_keys.attached(df)
                .withColumn(_parent_match_column(parent), has_parent)
                .drop("is_missing")
            )
        return df

    def _best(self, df: DataFrame, rank: list[str]) -> DataFrame:
        key, dedupe = self.feed.key, partial(super()._best, rank=rank)
        df = preaggregate_hot_keys(df, detect_hot_keys(self.text, key), dedupe)
        apply_layout = clean_table(self.feed).layout.arrange
        # If the updated_at string is shuffled anyway, parse it after the shuffle.
        return dedupe(
            _with_edit_order(apply_layout(df.drop("edited")))
            if "updated_at" in rank
            else apply_layout(df)
        )


def _record_key(feed: Feed) -> Column:
    """Return a reject's record key. Customers can be rejected for a null id, so they fall back to a record hash."""
    fallback = (
        [F.concat(F.lit("NULL_ID_"), record_hash(feed.columns))]
        if feed is CUSTOMERS
        else []
    )
    return F.coalesce(feed.key, *fallback)


def load_rank_columns(feed: Feed) -> list[str]:
    """Return the tie-breakers used when update time doesn't decide: latest ingestion first, then the raw values."""
    return [
        "ingestion_timestamp",
        *(name for name in list(feed.raw_columns)[1:] if name != "ingestion_timestamp"),
    ]


def _rank_columns(feed: Feed, selected: Iterable[str] = ()) -> list[str]:
    """Return the ranking columns up to the last selected one. Later columns can't affect the selected values."""
    rank = (
        ["edited", *load_rank_columns(feed)]
        if feed.versioned
        else load_rank_columns(feed)
    )
    return rank[: max(map(rank.index, selected), default=len(rank)) + 1]


def _edit_order_sql(timestamp_sql: str) -> str:
    """Return SQL that sorts a null update time after any timestamp a feed can contain."""
    return f"ifnull({timestamp_sql}, TIMESTAMP_NTZ '+10000-01-01 00:00:00')"


def _with_edit_order(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", f"{_edit_order_sql(TIME.read_sql('updated_at'))} AS edited"
    )


def _rank_of_clean_row(feed: Feed, row: str) -> Column:
    overrides = {name: f"{row}.as_written.{name}" for name in feed.typed_columns}
    overrides["edited"] = _edit_order_sql(f"{row}.updated_at")
    return F.expr(
        f"struct({', '.join(overrides.get(name, f'{row}.{name}') for name in _rank_columns(feed))})"
    )


def clean_table(feed: Feed) -> KeyedTable:
    """Return the feed's clean table definition, with files clustered by key range.

    Ids increase over time and recent rows change most often, so a nightly load touches few files.
    """
    return KeyedTable(feed.clean_table, (feed.key,), Layout(sort_by=(feed.key,)))


def merge_clean(
    warehouse: Warehouse,
    validated: PrescannedFeed,
    complete: bool = False,
    within: KeySet | None = None,
) -> LoadResult:
    """Upsert the clean rows into their table. A late-arriving older version never overwrites a newer one.

    If ``complete`` is set, the input is the full raw table and the stored table is instead synced to its clean
    rows: for all keys, or only for the keys in ``within``, where the two are known to differ.
    """
    table = clean_table(validated.feed)
    if within is not None:
        validated = validated.part(within.among(validated.text))
    if complete or not warehouse.has(table.name):
        return table.merge(
            warehouse, validated.clean(), within, complete=complete, arranged=True
        )
    incoming = KeySet.of_unique(validated.clean(), *table.keys)
    return table.merge(
        warehouse,
        incoming.rows,
        incoming,
        rank=partial(_rank_of_clean_row, validated.feed),
    )


def timestamp_rejects(validated: ValidatedFeed) -> DataFrame:
    return validated.rejects().withColumn(
        "rejected_at", timestamp_ntz_literal(utc_now())
    )


def write_rejects(
    warehouse: Warehouse, validated: ValidatedFeed, keep_earlier: bool = False
) -> Change:
    """Overwrite the feed's rejects partition. Use ``keep_earlier`` to append if no input row was validated before."""
    rejects = timestamp_rejects(validated)
    if keep_earlier:
        return warehouse.append(REJECTS, rejects, REJECTS_LAYOUT)
    return warehouse.overwrite(
        REJECTS, rejects, REJECTS_LAYOUT, [validated.feed.audit_name]
    )


def parse_rejected_rows(rejects: DataFrame, feed: Feed) -> DataFrame:
    """Reconstruct the raw rows from a feed's stored rejects."""
    records = rejects.filter("raw_record IS NOT NULL")
    return records.select(
        F.inline(F.array(F.from_json("raw_record", feed.raw_schema, _EXACT_TIMES)))
    )


def stage_feed(
    warehouse: Warehouse,
    validated: PrescannedFeed,
    complete: bool = False,
    keep_earlier_rejects: bool = False,
    within: KeySet | None = None,
) -> LoadResult:
    """Merge a feed's clean rows and write its rejects, to be committed together."""
    merge_result, rejects_change = run_concurrently(
        warehouse.spark,
        partial(merge_clean, warehouse, validated, complete, within),
        partial(write_rejects, warehouse, validated, keep_earlier_rejects),
    )
    return merge_result.with_rejects(rejects_change)
