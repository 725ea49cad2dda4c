"""Test retrying and resuming job stages."""

from unittest.mock import Mock

import pytest

from flightlens.plans.checks import FailedChecksError
from flightlens.plans.stages import run_stages
from flightlens.queries.warehouse import daily_log_refresh
from tests.builders import make_log_line, write_archive
from tests.compare import rows


def test_failed_stage_is_retried(warehouse):
    flaky_stage = Mock(side_effect=[OSError, OSError, None])
    (outcome,) = run_stages({"flaky": flaky_stage}, warehouse, "job", retries=2)
    assert (outcome.status, outcome.attempts) == ("succeeded", 3)


def test_run_aborts_when_retries_are_exhausted(warehouse):
    failing_stage = Mock(side_effect=OSError)
    next_stage = Mock()
    with pytest.raises(OSError):
        run_stages(
            {"broken": failing_stage, "following": next_stage},
            warehouse,
            "job",
            retries=2,
        )
    assert (failing_stage.call_count, next_stage.call_count) == (3, 0)


def test_failed_checks_are_not_retried(warehouse):
    check_stage = Mock(side_effect=FailedChecksError({"table.column": 1}))
    with pytest.raises(FailedChecksError):
        run_stages({"check": check_stage}, warehouse, "job", retries=2)
    assert check_stage.call_count == 1


def test_completed_stages_are_skipped_only_for_same_run_id(warehouse):
    stages = {"load": Mock(), "build": Mock(side_effect=[OSError, None, None, None])}

    def run_and_get_statuses(run_id):
        return [
            outcome.status for outcome in run_stages(stages, warehouse, "job", run_id)
        ]

    with pytest.raises(OSError):
        run_and_get_statuses("monday")
    assert run_and_get_statuses("monday") == ["skipped", "succeeded"]
    assert run_and_get_statuses("tuesday") == ["succeeded", "succeeded"]
    assert run_and_get_statuses(None) == ["succeeded", "succeeded"]


def test_daily_refresh_succeeds_on_clean_logs(spark, tmp_path):
    archive = write_archive(
        tmp_path, flight_log=[{"file_id": 1, "line_no": 2, "line": make_log_line()}]
    )
    routes_df = daily_log_refresh(spark, archive)
    assert rows(routes_df, "total_flights", "failed_checks", "run_status") == [
        (1, 0, "succeeded")
    ]
