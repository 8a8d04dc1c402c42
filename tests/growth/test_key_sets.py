from __future__ import annotations

from tests.support.tables import collect_sorted_rows
from tillhouse.operators import key_sets
from tillhouse.operators.key_sets import KeySet


def test_most_rows_skip_shuffle_when_keys_exceed_broadcast_limit(
    large_tables, monkeypatch, shuffled_rows
):
    monkeypatch.setattr(key_sets, "MAX_BROADCAST_BYTES", 0)
    df = large_tables.range(20_000)
    keys = KeySet.of(df.filter("id % 100 = 0").selectExpr("int(id) AS id"), "id")

    def check_split_counts() -> None:
        assert (keys.among(df).count(), keys.outside(df).count()) == (200, 19_800)

    assert shuffled_rows(large_tables, check_split_counts) < 2000


def test_filter_false_positives_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(key_sets, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(key_sets, "MAX_FILTER_WORDS", 1)
    df = spark.range(100).selectExpr("nullif(id, 0) AS id")
    keys = KeySet.missing(df, spark.range(70), "id")
    assert collect_sorted_rows(keys.among(df)) == [(n,) for n in range(70, 100)]
    assert collect_sorted_rows(keys.outside(df)) == [(n or None,) for n in range(70)]
    assert collect_sorted_rows(keys.attached(df)) == [
        (n or None, n >= 70 or None) for n in range(100)
    ]
