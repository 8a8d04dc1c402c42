"""Customer identity resolution queries, which match accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import identity
from tillhouse.queries.setting import derive_star_schema
from tillhouse.reports.customers import lifetime_value_by_person
from tillhouse.sources.feeds import CUSTOMERS, read_raw


def customer_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each account to a person by transitively matching on shared emails and phone numbers."""
    return identity.resolve_identities(
        derive_star_schema(spark, data_dir).raw(CUSTOMERS)
    )


def person_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime value and orders per person, across all their accounts."""
    return lifetime_value_by_person(derive_star_schema(spark, data_dir))


def customer_fuzzy_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each account to a master record by fuzzy matching on name and location."""
    return identity.build_master_records(
        derive_star_schema(spark, data_dir).raw(CUSTOMERS)
    )


def till_signup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map customer feed accounts and point-of-sale signups to master records by fuzzy matching across both sources."""
    return identity.build_master_records(accounts_with_till_signups(spark, data_dir))


def accounts_with_till_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw customer rows with the point-of-sale signups, which have the same schema."""
    signups = spark.read.schema(CUSTOMERS.raw_schema).parquet(
        f"{data_dir}/till_signups.parquet"
    )
    return read_raw(spark, data_dir, CUSTOMERS).unionByName(signups)
