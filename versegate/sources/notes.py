"""Small JSON state files for a job's settings, progress and pending work."""

import json
import logging
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from versegate.sources import filesystem

log = logging.getLogger(__name__)

_TRUNCATED_FILE_ERRORS = ("ChecksumException", "EOFException")


def write_note(spark: SparkSession, path: str, state: Mapping) -> None:
    """Create or overwrite a JSON state file."""
    filesystem.write_small_file(spark, path, json.dumps(state, indent=2).encode())


def read_state_file(spark: SparkSession, path: str) -> dict:
    """Read a JSON state file, or return an empty dict if it is missing or partially written."""
    if not filesystem.exists(spark, path):
        return {}
    try:
        return json.loads(filesystem.read_small_file(spark, path))
    except ValueError:
        pass
    except Py4JJavaError as error:
        if (
            error.java_exception.getClass().getSimpleName()
            not in _TRUNCATED_FILE_ERRORS
        ):
            raise
    log.warning("Ignoring the half-written note %s", path)
    return {}


class RunProgress:
    """Track completed steps so that an interrupted run can resume.

    Steps are recorded only after their output is complete. Saved progress is reused only if the
    previous run was incomplete and had the same ``inputs``; otherwise the run starts from scratch.
    """

    def __init__(
        self, spark: SparkSession, path: str, inputs: Mapping, resume: bool = True
    ):
        self._spark, self._path = spark, path
        self._inputs = json.loads(json.dumps(inputs))
        state = read_state_file(spark, path)
        can_resume = (
            resume and state.get("inputs") == self._inputs and not state["complete"]
        )
        self.finished: dict[str, dict] = state["finished"] if can_resume else {}
        self._save(complete=False)

    def record(self, step: str, result: Mapping) -> None:
        """Mark a step as finished and save its result."""
        self.finished[step] = dict(result)
        self._save(complete=False)

    def complete(self) -> None:
        """Mark the run as complete, so the next run starts from scratch."""
        self._save(complete=True)

    def _save(self, complete: bool) -> None:
        state = {
            "inputs": self._inputs,
            "finished": self.finished,
            "complete": complete,
        }
        write_note(self._spark, self._path, state)
