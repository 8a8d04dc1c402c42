"""Resampling of sources to target weights by entropy balancing, using only native Spark expressions.

Each document gets a sampling rate, its expected number of copies. The rates minimise the relative entropy to a uniform
rate of 1, subject to each source meeting its target word count and no rate exceeding a cap. The dual problem has one
variable per source, its exponential tilt, and gives each rate as ``exp(tilt * size)`` up to the cap. Long documents
therefore absorb most of the adjustment, while short ones keep a rate near 1. Newton's method solves for the tilts from
a histogram of sizes, and stochastic rounding converts the rates to integer copy counts.

Only numbers are shuffled. Texts are not, as long as Spark finds the sources table small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import as_column, unique_column_name, word_count
from tillhouse.operators.joins import lookup
from tillhouse.operators.running import with_global_position
from tillhouse.session import materialize

TOLERANCE = 1e-4
MAX_ITERATIONS = 100
ROUNDING_TRIALS = 64


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    sources = materialize(
        docs.select(as_column(source).alias("source")).distinct(), "sources"
    )
    cycle_idx = ((F.col("position") - 1) % len(cycle)).cast("int")
    ordered = with_global_position(sources, [F.col("source").asc_nulls_last()])
    return ordered.select(
        "source", F.lit([float(weight) for weight in cycle])[cycle_idx].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | str | None = None,
    key: str = "doc_id",
    source: str = "source",
    share: float = 1.0,
    max_copies: int = 3,
) -> DataFrame:
    """Add per-row ``size``, ``rate`` and ``copies`` columns, and per-source ``source_size`` and ``target`` columns.

    ``weights`` has the columns ``source`` and ``weight``. A budget of ``share`` times the total size is allocated to
    sources by weight. Each target is capped at ``max_copies`` times the source's size, and the excess is redistributed
    by weight. ``size`` defaults to the word count of ``text``. Results are deterministic regardless of partitioning.

    Null is treated as a regular source, and sources without a positive weight get no copies. Null or empty texts have
    size 0 and get one copy; long texts count in full. Within a source, rows with the same key and size get the same
    number of copies, including null keys and duplicate rows. Existing columns are preserved unless they share a name
    with one of the five added columns. Empty input returns an empty DataFrame.
    """
    planned, plan_col = _with_plan(docs, weights, size, key, source, share, max_copies)
    output_cols = {
        name: F.col(plan_col)[name]
        for name in ("size", "source_size", "target", "rate", "copies")
    }
    return planned.withColumns(output_cols).drop(plan_col)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | str | None = None,
    key: str = "doc_id",
    source: str = "source",
    share: float = 1.0,
    max_copies: int = 3,
) -> DataFrame:
    """Resample ``docs``, emitting each row unchanged once per copy that ``plan_mix`` assigns to it."""
    planned, plan_col = _with_plan(docs, weights, size, key, source, share, max_copies)
    return planned.withColumn(
        plan_col, F.explode(F.array_repeat(F.lit(0), F.col(plan_col)["copies"]))
    ).drop(plan_col)


def compute_capped_targets(
    sources: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Add a ``target`` column from ``source_size`` and ``weight``, redistributing capped excess by water-filling."""
    cap = F.col("source_size") * max_copies
    size_per_weight = 0.0
    prev_capped_count = -1
    while True:
        is_capped = (F.col("weight") > 0) & (F.col("weight") * size_per_weight >= cap)
        total_size, capped_count, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            _exact_sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), F.col("weight") * size_per_weight)
            )
        size_per_weight = (share * total_size - capped_size) / uncapped_weight
        prev_capped_count = capped_count


def solve_tilts(histogram: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Solve for the ``tilt`` at which each source's expected word count, given the histogram, meets its target.

    Each iteration runs one aggregation to compute the dual's gradient and Hessian. The Hessian is diagonal because
    sources are disjoint. If a Newton step leaves the bracketing interval, the solver falls back to bisection.
    """
    log_ratio = F.log(F.try_divide("target", "source_size"))
    bounds = log_ratio / F.col("shortest"), log_ratio / F.nullifzero("longest")
    initial_state = {
        "tilt": log_ratio / F.col("typical"),
        "low": F.least(*bounds),
        "high": F.greatest(*bounds),
    }
    state = targets.withColumns(initial_state).select(
        "group", "weight", "source_size", "target", *initial_state
    )
    rate = _sampling_rate(F.col("size"), max_copies)
    bin_words = F.col("size") * F.col("count")
    tilt = F.col("tilt")
    expected = F.col("expected")
    target = F.col("target")
    for _ in range(MAX_ITERATIONS):
        estimates = (
            lookup(histogram, state, "group")
            .groupBy(state.columns)
            .agg(
                _exact_sum(bin_words * rate).alias("expected"),
                _exact_sum(
                    F.when(rate < max_copies, bin_words * rate * F.col("size"))
                ).alias("slope"),
            )
        )
        converged = F.abs(expected - target) <= F.greatest(
            target * TOLERANCE, F.lit(0.01)
        )
        low = F.when(expected < target, tilt).otherwise(F.col("low"))
        high = F.when(expected > target, tilt).otherwise(F.col("high"))
        newton_tilt = tilt - F.log(F.try_divide(expected, target)) * F.try_divide(
            expected, "slope"
        )
        next_tilt = F.when(
            (newton_tilt > low) & (newton_tilt < high), newton_tilt
        ).otherwise(F.signum(low) * F.sqrt(low * high))
        updates = {
            "tilt": F.when(converged, tilt).otherwise(next_tilt),
            "low": low,
            "high": high,
            "solved": converged,
        }
        state = materialize(
            estimates.withColumns(updates).drop("expected", "slope"), "tilts"
        )
        if state.filter("NOT solved").isEmpty():
            return state.drop("low", "high", "solved")
    raise RuntimeError(
        f"the tilts of the sources did not converge in {MAX_ITERATIONS} iterations"
    )


def _with_plan(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | str | None,
    key: str,
    source: str,
    share: float,
    max_copies: int,
) -> tuple[DataFrame, str]:
    """Add a struct column with each document's sampling plan, and return the DataFrame and that column's name."""
    if share <= 0 or max_copies < 1:
        raise ValueError("the share must be positive, and at least one copy allowed")
    doc_size = F.greatest(
        (word_count("text") if size is None else as_column(size)).cast("long"), F.lit(0)
    )
    metadata_expr = F.struct(
        doc_size.alias("size"), F.xxhash64(as_column(key)).alias("draw")
    )
    metadata_col = unique_column_name(docs, "facts")
    plan_col = unique_column_name(docs, "plan")
    doc_sizes = docs.select(
        _null_safe_key(source).alias("group"), metadata_expr.alias("own")
    ).select("group", "own.*")
    source_plans = _plan_sources(
        materialize(doc_sizes, "sizes"), weights, share, max_copies
    )
    joined = docs.withColumn(metadata_col, metadata_expr).join(
        source_plans.select(F.struct("*").alias(plan_col)),
        _null_safe_key(source) == F.col(plan_col)["group"],
    )
    doc_metadata = F.col(metadata_col)
    source_plan = F.col(plan_col)
    rate = _sampling_rate(doc_metadata["size"], max_copies, source_plan)
    doc_plan = F.struct(
        doc_metadata["size"].alias("size"),
        source_plan["source_size"].alias("source_size"),
        source_plan["target"].alias("target"),
        rate.alias("rate"),
        _stochastic_round(
            rate, doc_metadata["draw"], doc_metadata["size"], source_plan["rounding"]
        ).alias("copies"),
    )
    return joined.withColumn(plan_col, doc_plan).drop(metadata_col), plan_col


def _plan_sources(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Return one row per source with its target, its tilt, and the rounding seed that comes closest to the target."""
    histogram = materialize(doc_sizes.groupBy("group", "size").count(), "histogram")
    source_stats = histogram.groupBy("group").agg(
        F.expr("sum(size * count) AS source_size"),
        F.expr("min(nullif(size, 0)) AS shortest"),
        F.expr("max(size) AS longest"),
        F.try_divide(
            _exact_sum(F.expr("double(size) * size * count")),
            F.expr("sum(size * count)"),
        ).alias("typical"),
    )
    source_weights = weights.groupBy(_null_safe_key("source").alias("group")).agg(
        _exact_sum(F.col("weight")).alias("weight")
    )
    weighted = source_stats.join(source_weights, "group", "left").withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )
    tilts = solve_tilts(
        histogram,
        compute_capped_targets(materialize(weighted, "sources"), share, max_copies),
        max_copies,
    )
    doc_rates = lookup(doc_sizes, tilts, "group").withColumn(
        "rate", _sampling_rate(F.col("size"), max_copies)
    )
    doc_trials = doc_rates.withColumn(
        "rounding", F.explode(F.lit(list(range(ROUNDING_TRIALS))))
    )
    sampled_size = F.sum(
        F.col("size")
        * _stochastic_round(*map(F.col, ("rate", "draw", "size", "rounding")))
    )
    # Group by a struct so the aggregation doesn't reuse the join's partitioning and Spark can split a skewed source.
    trials = doc_trials.groupBy(F.struct("group", "rounding").alias("trial"))
    trial_errors = trials.agg(
        F.abs(sampled_size - F.max("target")).alias("miss")
    ).select("trial.*", "miss")
    best_trials = trial_errors.groupBy("group").agg(
        F.min(F.struct("miss", "rounding"))["rounding"].alias("rounding")
    )
    return materialize(tilts.join(best_trials, "group"), "mix")


def _null_safe_key(source: str) -> Column:
    """Build a null-safe join key from the source column."""
    return F.coalesce(F.concat(F.lit("="), as_column(source).cast("string")), F.lit(""))


def _exact_sum(values: Column) -> Column:
    """Sum as decimals so that, unlike a floating-point sum, the result does not depend on row order."""
    return F.sum(values.cast("decimal(38,12)")).cast("double")


def _sampling_rate(
    size: Column, max_copies: int, source_plan: Column | None = None
) -> Column:
    """Compute the tilted rate, reading source fields from ``source_plan`` if given, or else from top-level columns."""
    get_field = F.col if source_plan is None else source_plan.getField
    return (
        F.when(get_field("weight") == 0, 0.0)
        .when(size == 0, 1.0)
        .when(
            get_field("target") >= get_field("source_size") * max_copies,
            float(max_copies),
        )
        .otherwise(F.least(F.exp(get_field("tilt") * size), F.lit(float(max_copies))))
    )


def _stochastic_round(
    rate: Column, key_hash: Column, size: Column, seed: Column
) -> Column:
    """Round ``rate`` up with probability equal to its fractional part, and down otherwise."""
    return F.floor(
        rate + F.shiftrightunsigned(F.xxhash64(key_hash, size, seed), 32) / 2**32
    ).cast("int")
