"""Checkpoint the completed tasks of each refresh so that an interrupted run can resume."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import date, timedelta

from duecourse.sources.schemas import SchemaError
from duecourse.storage.paths import SharedPath
from duecourse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

RUNS_DIR = "refresh_runs"
COMPLETION_MARKER_FILE = "finished.json"
RETRY_DELAY = timedelta(minutes=5)


def run_with_retry[R](task_name: str, task_fn: Callable[[], R], delay: timedelta) -> R:
    """Call ``task_fn``, retrying once after ``delay`` to recover from transient failures.

    A ``SchemaError`` is raised immediately, since retrying cannot fix invalid input.
    """
    try:
        return task_fn()
    except SchemaError:
        raise
    except Exception:
        log.warning(
            "task %s failed; trying once more in %s", task_name, delay, exc_info=True
        )
    time.sleep(delay.total_seconds())
    return task_fn()


@dataclass(frozen=True)
class RunLedger:
    """The checkpoint directory of one run, with a JSON file for each completed task."""

    folder: SharedPath
    retry_pause: timedelta

    @classmethod
    def open(
        cls,
        warehouse: Warehouse,
        run_date: date | None,
        retry_pause: timedelta = RETRY_DELAY,
    ) -> RunLedger:
        """Resume the warehouse's latest run if it is for this date and incomplete; otherwise start a new one.

        An older incomplete run is never resumed, because later runs have overwritten its tables.
        """
        runs_dir = warehouse.root / RUNS_DIR
        date_label = run_date.isoformat() if run_date else "undated"
        latest_run = max(runs_dir.names(), default="0_")
        run_number, _, latest_date_label = latest_run.partition("_")
        if (
            latest_date_label == date_label
            and not (runs_dir / latest_run / COMPLETION_MARKER_FILE).exists()
        ):
            return cls(runs_dir / latest_run, retry_pause)
        new_run_dir = runs_dir / f"{int(run_number) + 1:06d}_{date_label}"
        (new_run_dir / "started.json").write_json({"run_date": date_label})
        return cls(new_run_dir, retry_pause)

    def run[R](
        self, task_name: str, result_type: type[R], task_fn: Callable[[], R]
    ) -> R:
        """Return the task's checkpointed result, or run it with one retry and checkpoint the result.

        ``result_type`` must be a dataclass.
        """
        checkpoint_path = self.folder / f"{task_name}.json"
        if checkpoint_path.exists():
            log.info("task %s is already done", task_name)
            return result_type(**checkpoint_path.read_json())
        result = run_with_retry(task_name, task_fn, self.retry_pause)
        checkpoint_path.write_json(asdict(result))
        return result

    def finish(self, succeeded: bool) -> None:
        """Mark the run as complete, so that the next one for the same date starts from scratch."""
        (self.folder / COMPLETION_MARKER_FILE).write_json({"ok": succeeded})


def get_unsuccessful_latest_run(warehouse: Warehouse) -> str | None:
    """Return the name of the warehouse's latest refresh if it failed or is incomplete, otherwise ``None``."""
    runs_dir = warehouse.root / RUNS_DIR
    latest_run = max(runs_dir.names(), default=None)
    if latest_run is None:
        return None
    marker_path = runs_dir / latest_run / COMPLETION_MARKER_FILE
    return (
        None if marker_path.exists() and marker_path.read_json()["ok"] else latest_run
    )
