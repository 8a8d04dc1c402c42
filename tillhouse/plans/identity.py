"""Identity resolution: link customer accounts that belong to the same person so they are aggregated together."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.rules import is_valid_email
from tillhouse.operators.components import connected_components, edges_by_shared_token
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import deduplicate_by_rank
from tillhouse.operators.similarity import edges_by_single_edit
from tillhouse.session import materialize
from tillhouse.sources.feeds import CUSTOMERS

# Anything shorter is a placeholder, such as '0' or 'none'.
MIN_PHONE_DIGITS = 7

_PROFILE_COLUMNS = ("first_name", "last_name", "email", "phone", "city", "country")
_FUZZY_MATCH_COLUMNS = ("first_name", "last_name", "city")
_ACCENTED = "".join(
    c
    for c in map(chr, range(0xC0, 0x250))
    if c.islower() and unicodedata.normalize("NFD", c) != c
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", c)[0] for c in _ACCENTED)


def resolve_identities(raw_customers: DataFrame) -> DataFrame:
    """Assign each account a ``person_id``, grouping accounts transitively linked by a shared email or phone.

    All account versions are used, including superseded and invalid ones. The ``person_id`` is the smallest
    ``customer_id`` in the group.
    """
    accounts = CUSTOMERS.text(raw_customers).filter("customer_id IS NOT NULL")
    email = F.when(is_valid_email(F.col("email")), F.lower("email"))
    contacts = accounts.select(
        "customer_id", F.explode(F.array(email, _normalize_phone())).alias("contact")
    ).dropna()
    edges = edges_by_shared_token(contacts, "customer_id", ["contact"])
    components = connected_components(
        accounts.select("customer_id").distinct(), "customer_id", edges
    )
    return components.toDF("customer_id", "person_id", "account_count")


def build_master_records(raw_customers: DataFrame, min_length: int = 5) -> DataFrame:
    """Cluster accounts by fuzzy matching on name and location, and return each account with its master record.

    No shared email or phone is required. Two accounts match if any of their versions have the same country, first
    name, last name and city, ignoring case, accents, spaces and punctuation. First and last names may be swapped, and
    one name or the city may differ by a single edit if it has at least ``min_length`` letters. Versions missing
    either name or the city never match. Each master record field takes the most recently updated non-null value.
    """
    rank_columns = ["updated_at", "ingestion_timestamp"]
    versions = (
        CUSTOMERS.typed(raw_customers)
        .filter("customer_id IS NOT NULL")
        .select("customer_id", *rank_columns, *_PROFILE_COLUMNS)
    )
    normalized = versions.select(
        "customer_id",
        *(
            _normalize_text(name).alias(name)
            for name in (*_FUZZY_MATCH_COLUMNS, "country")
        ),
    )
    edges = _find_fuzzy_matches(
        materialize(
            normalized.dropna(subset=list(_FUZZY_MATCH_COLUMNS)).distinct(), "spellings"
        ),
        min_length,
    )
    components = connected_components(
        deduplicate_by_rank(versions, ["customer_id"], rank_columns),
        "customer_id",
        edges,
    )
    master_records = (
        components.filter("group_size > 1")
        .groupBy("group_id")
        .agg(*map(_latest_non_null, _PROFILE_COLUMNS))
    )
    return lookup(components, master_records, "group_id").selectExpr(
        "customer_id",
        "group_id AS master_id",
        "group_size AS account_count",
        *(f"ifnull(best_{name}, {name}) AS {name}" for name in _PROFILE_COLUMNS),
    )


def estimate_merge_recall(
    raw_customers: DataFrame, master_records: DataFrame
) -> DataFrame:
    """Estimate the fraction of duplicate accounts in the raw rows that :func:`build_master_records` found.

    Matching does not use phone numbers, so a number shared by exactly two accounts serves as a labeled duplicate
    pair. Relatives who share a number count as false negatives, so ``recall`` is a conservative estimate.
    """
    phones = (
        CUSTOMERS.text(raw_customers)
        .select("customer_id", _normalize_phone().alias("phone"))
        .dropna()
        .distinct()
    )
    accounts_by_phone = lookup(
        phones, master_records.select("customer_id", "master_id"), "customer_id"
    ).groupBy("phone")
    phone_stats = accounts_by_phone.agg(
        F.count("*").alias("accounts"),
        F.expr("min(master_id) = max(master_id) AS merged"),
    )
    return phone_stats.filter("accounts = 2").selectExpr(
        "count(*) AS known_pairs", "avg(int(merged)) AS recall"
    )


def _normalize_phone() -> Column:
    digits = F.regexp_replace("phone", "[^0-9]+", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)


def _latest_non_null(column: str) -> Column:
    candidates = F.when(
        F.isnotnull(column), F.struct("updated_at", "customer_id", column)
    )
    return F.max(candidates)[column].alias(f"best_{column}")


def _normalize_text(column: str) -> Column:
    """Lowercase the text, strip accents and keep only letters and digits. Return null if the result is empty."""
    unaccented = F.translate(F.lower(column), _ACCENTED, _UNACCENTED)
    return F.nullif(F.regexp_replace(unaccented, r"[^\p{L}\p{N}]+", ""), F.lit(""))


def _find_fuzzy_matches(accounts: DataFrame, min_length: int) -> DataFrame:
    match_key = F.struct(
        F.sort_array(F.array("first_name", "last_name")), "city", "country"
    )
    exact_edges = edges_by_shared_token(
        accounts.withColumn("whole", match_key).hint("merge"), "customer_id", ["whole"]
    )

    def build_candidate(column: str) -> Column:
        blocking_key = F.concat_ws(
            "|",
            F.lit(column == "city"),
            *(other for other in _FUZZY_MATCH_COLUMNS if other != column),
            "country",
        )
        return F.struct(blocking_key.alias("rest"), F.col(column).alias("text"))

    candidates = accounts.select(
        "customer_id", F.inline(F.array(*map(build_candidate, _FUZZY_MATCH_COLUMNS)))
    )
    return exact_edges.unionByName(
        edges_by_single_edit(candidates, "customer_id", "rest", "text", min_length)
    )
