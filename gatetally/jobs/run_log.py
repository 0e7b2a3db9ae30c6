"""Record the outcome of each stage of a nightly run, in the format that the job monitor reads."""

import json
import logging
from collections.abc import Callable
from datetime import UTC, date, datetime

from gatetally.quality.monitor import COMPLETION_MARKER, LOG_FOLDER
from gatetally.session import generate_unique_name
from gatetally.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_RUN_LEVEL_STAGE = "nightly"


class RunLog:
    """The run log for one as-of date, stored as one small file per entry.

    After an incomplete run, the next run skips the stages that already succeeded. After a complete
    run, the next run repeats every stage and so ingests any data that has landed since.
    """

    def __init__(self, warehouse: Warehouse, as_of: date):
        self._folder = warehouse.folder
        self._place = f"{LOG_FOLDER}/{as_of}"
        self._completed: set[str] = set()
        for file_name in self._folder.names(self._place):
            entry = json.loads(self._folder.read_text(f"{self._place}/{file_name}"))
            if entry["job"] == _RUN_LEVEL_STAGE:
                self._completed.clear()
            elif entry["state"] == "SUCCEEDED":
                self._completed.add(entry["job"])

    def run(self, job: str, task: Callable[[], object]) -> None:
        """Run a stage unless it has already completed, and record its result or exception."""
        if job in self._completed:
            log.info("%s: completed by an earlier attempt", job)
            return
        try:
            result = task()
        except Exception as error:
            self._record(job, "ERROR", "FAILED", str(error))
            raise
        self._record(
            job, "INFO", "SUCCEEDED", f"{COMPLETION_MARKER} {result or 'done'}"
        )

    def finish(self) -> None:
        self._record(
            _RUN_LEVEL_STAGE, "INFO", "SUCCEEDED", f"{COMPLETION_MARKER} all stages"
        )

    def _record(self, job: str, severity: str, state: str, message: str) -> None:
        timestamp = datetime.now(UTC).isoformat()
        entry = {
            "job": job,
            "time": timestamp,
            "severity": severity,
            "state": state,
            "text": message,
        }
        self._folder.create_text(
            f"{self._place}/{generate_unique_name()}.json", json.dumps(entry) + "\n"
        )
        log.log(logging.getLevelNamesMapping()[severity], "%s: %s", job, message)
