"""Daily pipeline: load a delivery, rebuild the marts and validate the staging tables."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Row, SparkSession
from pyspark.sql.types import DataType

from feedmart.ingest.staging import StagingArea
from feedmart.marts.catalog import rebuild
from feedmart.quality import checks
from feedmart.schemas import NUMERIC_IDS
from feedmart.sources.documents import read_documents
from feedmart.sources.store import Snapshot

Result = TypeVar("Result")

log = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """Raised when a pipeline stage still fails after all retries."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage


@dataclass(frozen=True)
class RefreshResult:
    """Output of a successful run: staging tables, marts, rejected files and quality check results."""

    tables: Snapshot
    checks: list[Row]


def refresh(
    spark: SparkSession,
    feed: str,
    staging: str | None,
    output: str | None,
    *,
    lines: bool = False,
    id_type: DataType = NUMERIC_IDS,
    retries: int = 1,
    on_failure: Callable[[StageFailed], None] | None = None,
) -> RefreshResult:
    """Merge the JSON delivery at ``feed`` into the tables at ``output`` and rebuild the marts.

    The first run is seeded from the tables at ``staging``, if any. Each stage is atomic and
    idempotent. If a stage still fails after ``retries`` more attempts, :class:`StageFailed` is
    passed to ``on_failure`` and raised. Quality checks run last, so the marts can be inspected
    even if the checks fail.
    """

    def run_stage(
        name: str, action: Callable[[], Result], retries_left: int = retries
    ) -> Result:
        try:
            return action()
        except Exception as error:
            if not retries_left:
                failure = StageFailed(name, error)
                if on_failure:
                    on_failure(failure)
                raise failure from error
            log.warning("stage '%s' failed and will be tried again: %s", name, error)
        return run_stage(name, action, retries_left - 1)

    staging_area = StagingArea(spark, output, seed=staging, id_type=id_type)
    merged = run_stage(
        "load", lambda: staging_area.load_documents(read_documents(spark, feed, lines))
    )
    tables = run_stage("marts", lambda: rebuild(merged, staging_area.store))
    return RefreshResult(
        tables,
        run_stage("checks", lambda: checks.enforce_checks(checks.build_report(tables))),
    )
