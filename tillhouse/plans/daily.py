"""The daily pipeline, from file ingestion to mart refresh and data quality checks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.plans.audit import audited_run
from tillhouse.plans.build import run_build_steps
from tillhouse.plans.ingestion import run_ingestion_steps
from tillhouse.plans.marts import run_mart_steps
from tillhouse.quality.checks import run_quality_step
from tillhouse.sources.warehouse import Warehouse


def run_daily(
    warehouse: Warehouse, files: DataFrame, today: date, batch_id: str | None = None
) -> str:
    """Run ingestion, the build, the mart refresh and quality checks in order, so marts never read stale facts.

    A failed quality rule is recorded but doesn't fail the run. Returns the batch ID; rerunning with that ID
    after a failure executes only the remaining steps.
    """
    with audited_run(warehouse, "daily", batch_id) as run:
        run_ingestion_steps(run, files)
        run_build_steps(run, today)
        run_mart_steps(run)
        run_quality_step(run, today)
    return run.batch_id
