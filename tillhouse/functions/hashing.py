"""JSON serialization and record hashes for change detection."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(columns: Iterable[str]) -> Column:
    """Serialize the columns as a compact JSON object in the given order, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def record_hash(columns: Iterable[str]) -> Column:
    """Return the lowercase SHA-256 of the columns as JSON, with keys sorted so column order doesn't matter."""
    return F.sha2(json_object(sorted(columns)), 256)


def fingerprint(columns: Iterable[str]) -> Column:
    """Return two fast 64-bit hashes to shuffle instead of wide rows. Includes null flags, as Spark hashes skip nulls."""
    hash_inputs = [expr for name in columns for expr in (F.isnull(name), F.col(name))]
    return F.struct(
        F.xxhash64(*hash_inputs).alias("high"),
        F.xxhash64(F.lit(1), *hash_inputs).alias("low"),
    )


def delimited_hash(columns: Iterable[str]) -> Column:
    """Return the uppercase SHA-256 of the columns joined by ``|``, treating nulls as empty strings."""
    return F.upper(
        F.sha2(
            F.concat_ws("|", *(F.coalesce(name, F.lit("")) for name in columns)), 256
        )
    )
