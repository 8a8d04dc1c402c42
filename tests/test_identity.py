"""Tests for customer identity resolution. All names, addresses and phone numbers are synthetic."""

from __future__ import annotations

from tests.support.shop import UPDATED_AT, LATER_UPDATED_AT
from tests.support.tables import create_raw_df, read_rows, collect_sorted_rows
from tillhouse.plans.identity import (
    build_master_records,
    estimate_merge_recall,
    resolve_identities,
)
from tillhouse.queries.customers import (
    accounts_with_till_signups,
    customer_fuzzy_merge,
    till_signup_merge,
)
from tillhouse.sources.feeds import CUSTOMERS


def test_emails_and_phones_link_transitively_across_versions_ignoring_placeholders(
    spark,
):
    contacts = [
        ("a", "one@mail.example", None),
        ("b", "ONE@mail.example", "0"),
        ("b", "broken", "(555) 010-2030"),
        ("c", None, "555.010.2030"),
        ("d", "broken", "0"),
        ("", "one@mail.example", "555 9999"),
        ("e", None, "555 9999"),
    ]
    raw_df = create_raw_df(
        spark,
        CUSTOMERS,
        *(dict(zip(("customer_id", "email", "phone"), row)) for row in contacts),
    )
    assert collect_sorted_rows(resolve_identities(raw_df)) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]


def test_fuzzy_merge_allows_one_typo_but_not_two_or_different_locations(spark):
    base_customer = {
        "first_name": "Renée",
        "last_name": "Oakridge",
        "city": "Northport",
        "country": "X",
        "updated_at": UPDATED_AT,
    }
    matches = {
        "a": {"email": "old@mail.example", "phone": "1"},
        "b": {"first_name": " RENEE ", "last_name": "Oak-Ridge"},
        "c": {"last_name": "Oakrdige"},
        "d": {"city": "Northpor"},
        "e": {"first_name": "Oakridge", "last_name": "Renee"},
        "f": {
            "first_name": "Renne",
            "email": "new@mail.example",
            "updated_at": LATER_UPDATED_AT,
        },
    }
    non_matches = {
        "g": {"first_name": "Rinee", "last_name": "Oakbridge"},
        "h": {"city": "Southport"},
        "i": {"country": "Y"},
        "j": {"city": None},
        "k": {"city": ""},
        "l": {"first_name": "Tim"},
        "m": {"first_name": "Tom"},
    }
    rows = (
        base_customer | overrides | {"customer_id": customer_id}
        for customer_id, overrides in (matches | non_matches).items()
    )
    masters_df = build_master_records(create_raw_df(spark, CUSTOMERS, *rows))
    expected = [(customer_id, "a", len(matches)) for customer_id in matches] + [
        (customer_id, customer_id, 1) for customer_id in non_matches
    ]
    assert (
        collect_sorted_rows(masters_df, "customer_id", "master_id", "account_count")
        == expected
    )
    merged_df = masters_df.filter("master_id = 'a'")
    assert set(collect_sorted_rows(merged_df, "first_name", "email", "phone")) == {
        ("Renne", "new@mail.example", "1")
    }


def test_detects_duplicate_despite_address_change_and_typo_in_swapped_names(spark):
    base_customer = {
        "first_name": "Renee",
        "last_name": "Oakridge",
        "city": "Northport",
        "updated_at": UPDATED_AT,
    }
    rows = [
        base_customer | {"customer_id": "a"},
        base_customer
        | {"customer_id": "a", "city": "Elsewhere", "updated_at": LATER_UPDATED_AT},
        base_customer
        | {"customer_id": "b", "first_name": "Oakrige", "last_name": "Renee"},
    ]
    masters_df = build_master_records(create_raw_df(spark, CUSTOMERS, *rows))
    assert collect_sorted_rows(masters_df, "customer_id", "master_id", "city") == [
        ("a", "a", "Elsewhere"),
        ("b", "a", "Elsewhere"),
    ]


def test_fuzzy_merge_meets_recall_threshold_with_shared_phones_as_ground_truth(
    spark, large_dir
):
    masters_df = till_signup_merge(spark, large_dir)
    [(known_pairs, recall)] = estimate_merge_recall(
        accounts_with_till_signups(spark, large_dir), masters_df
    ).collect()
    assert known_pairs > 500 and recall > 0.65
    assert collect_sorted_rows(masters_df, "max(account_count) < 20") == [(True,)]


def test_every_account_gets_exactly_one_master_record(spark, odd_dir, empty_dir):
    customer_ids = {
        row["customer_id"] for row in read_rows(odd_dir, "raw_customers")
    } - {None, ""}
    id_pairs = collect_sorted_rows(
        customer_fuzzy_merge(spark, odd_dir), "customer_id", "master_id"
    )
    assert [customer_id for customer_id, _ in id_pairs] == sorted(customer_ids)
    assert all((master_id, master_id) in id_pairs for _, master_id in id_pairs)
    assert customer_fuzzy_merge(spark, empty_dir).isEmpty()
