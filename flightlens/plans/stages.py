"""Sequential execution of job stages, with retries and progress checkpoints."""

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from flightlens.plans.checks import FailedChecksError
from flightlens.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageOutcome:
    """The result of a stage: ``succeeded``, or ``skipped`` if it already completed under the same run ID."""

    stage: str
    status: str
    attempts: int = 0
    seconds: float = 0.0
    note: str | None = None


def run_stages(
    stages: Mapping[str, Callable[[], str | None]],
    warehouse: Warehouse,
    job_name: str,
    run_id: str | None = None,
    retries: int = 0,
    retry_wait_seconds: float = 0,
) -> list[StageOutcome]:
    """Run the stages in order, raising if one exhausts its retries. Each stage may return a summary message.

    With a ``run_id``, progress is checkpointed in the warehouse and a restart with the same ID skips completed
    stages. Stages must be idempotent, because a run can stop after a stage finishes but before it is checkpointed.
    """
    checkpoint_key = f"run:{job_name}"
    checkpoint = warehouse.snapshot().marks.get(checkpoint_key, {})
    completed_stages = (
        checkpoint["finished"] if run_id and checkpoint.get("run_id") == run_id else []
    )

    outcomes = []
    for name, stage in stages.items():
        if name in completed_stages:
            outcomes.append(StageOutcome(name, "skipped"))
        else:
            outcomes.append(_run_with_retries(name, stage, retries, retry_wait_seconds))
            completed_stages = [*completed_stages, name]
            if run_id:
                with warehouse.update() as update:
                    update.marks[checkpoint_key] = {
                        "run_id": run_id,
                        "finished": completed_stages,
                    }
        logger.info("%s: %s", job_name, outcomes[-1])
    return outcomes


def _run_with_retries(
    name: str, stage: Callable[[], str | None], retries: int, wait_seconds: float
) -> StageOutcome:
    start_time = time.monotonic()
    attempts = 0
    while True:
        attempts += 1
        try:
            summary = stage()
            return StageOutcome(
                name,
                "succeeded",
                attempts,
                round(time.monotonic() - start_time, 2),
                summary,
            )
        except Exception as error:
            logger.error("Stage '%s' failed on attempt %d: %s", name, attempts, error)
            # Data quality failures are not retried: the same data would fail again.
            if attempts > retries or isinstance(error, FailedChecksError):
                raise
        time.sleep(wait_seconds)
