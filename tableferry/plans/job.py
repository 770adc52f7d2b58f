"""Run multiple loads as one resumable job, in parallel and with per-dataset failure isolation."""

from __future__ import annotations

import json
import logging
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tableferry.errors import LoadError
from tableferry.plans.load import Load, Mode, run_load
from tableferry.session import run_concurrently, create_local_dataframe
from tableferry.storage import FileSystem, join_uri, get_or_create_persistent_id

log = logging.getLogger(__name__)

LOADED = "loaded"
SKIPPED = "skipped"
FAILED = "failed"
REPORT_SCHEMA = (
    "dataset string, status string, rows_read bigint, rows_written bigint, error string"
)
# These modes apply only to a job's first write to a target. Once one dataset has loaded, the
# remaining datasets that share its target are appended.
_FIRST_WRITE_MODES = (Mode.OVERWRITE, Mode.IGNORE, Mode.ERROR_IF_EXISTS)


@dataclass(frozen=True)
class DatasetOutcome:
    """The result of loading one dataset."""

    dataset: str
    status: str
    rows_read: int | None = None
    rows_written: int = 0
    cause: Exception | None = field(default=None, compare=False)

    @property
    def error(self) -> str | None:
        """A one-line error summary, or ``None`` if the load did not fail."""
        if self.cause is None:
            return None
        if isinstance(self.cause, Py4JJavaError):
            return self.cause.java_exception.toString().partition("\n")[0]
        return f"{type(self.cause).__name__}: {str(self.cause).strip()}".partition(
            "\n"
        )[0]

    def as_row(self) -> tuple:
        return self.dataset, self.status, self.rows_read, self.rows_written, self.error


class JobReport:
    """A job's outcomes: loaded and skipped datasets in input order, then failures by name."""

    def __init__(self, outcomes: Sequence[DatasetOutcome]):
        self.failures = sorted(
            (o for o in outcomes if o.status == FAILED), key=lambda o: o.dataset
        )
        self.outcomes = [*(o for o in outcomes if o.status != FAILED), *self.failures]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_local_dataframe(
            spark, [outcome.as_row() for outcome in self.outcomes], REPORT_SCHEMA
        )

    def __str__(self) -> str:
        return "\n".join(
            f"{o.dataset}: {o.status}, {o.error or f'{o.rows_written} rows written'}"
            for o in self.outcomes
        )


class IncompleteJob(LoadError):
    """Raised when any dataset fails. Successful loads are not rolled back; see ``report``."""

    def __init__(self, report: JobReport):
        summary = f"{len(report.failures)} of {len(report.outcomes)} datasets failed"
        super().__init__(f"{summary}\n{report}")
        self.report = report


class JobJournal:
    """Persists dataset outcomes across attempts of one job. Use a new folder for each new job."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._files = FileSystem(spark, folder)
        self._job_id = get_or_create_persistent_id(spark, join_uri(folder, "job-id"))

    def label(self, dataset: str) -> str:
        """Return the idempotency key for the dataset's write.

        It prevents a duplicate write if the job stops before recording the outcome.
        """
        return f"job-{self._job_id}-{dataset}"

    def has_loaded(self, dataset: str) -> bool:
        return self._files.exists(self._entry(dataset, LOADED))

    def record(self, outcome: DatasetOutcome) -> None:
        name = (
            LOADED
            if outcome.status == LOADED
            else f"{outcome.status}-{uuid.uuid4().hex}"
        )
        entry = {"rows_written": outcome.rows_written, "error": outcome.error}
        self._files.write_text(self._entry(outcome.dataset, name), json.dumps(entry))

    def _entry(self, dataset: str, name: str) -> str:
        return join_uri(self._folder, f"dataset-{quote(dataset, safe='')}/{name}.json")


def run_job(
    spark: SparkSession,
    loads: Mapping[str, Load],
    parallelism: int = 1,
    journal: str | None = None,
    count_source: bool = False,
) -> JobReport:
    """Run each dataset's load, and raise :class:`IncompleteJob` at the end if any failed.

    Up to ``parallelism`` targets are written concurrently. Datasets that share a target run
    sequentially in input order, so each delta load sees the rows written before it. With a
    ``journal`` folder, a restart skips the datasets that an earlier attempt loaded.
    """
    job_journal = JobJournal(spark, journal) if journal else None
    loads_by_target: dict[tuple, dict[str, Load]] = defaultdict(dict)
    for dataset, load in loads.items():
        loads_by_target[load.target.address][dataset] = load

    def run_target_loads(queue: Mapping[str, Load]) -> list[DatasetOutcome]:
        loaded = {
            dataset
            for dataset in queue
            if job_journal and job_journal.has_loaded(dataset)
        }
        outcomes = [DatasetOutcome(dataset, SKIPPED) for dataset in loaded]
        for dataset, load in queue.items():
            if dataset in loaded:
                continue
            if loaded and load.mode in _FIRST_WRITE_MODES:
                load = replace(load, mode=Mode.APPEND)
            outcomes.append(
                _attempt_load(spark, dataset, load, job_journal, count_source)
            )
            if outcomes[-1].status == LOADED:
                loaded.add(dataset)
        return outcomes

    results = run_concurrently(
        spark, run_target_loads, loads_by_target.values(), parallelism
    )
    outcome_by_dataset = {
        outcome.dataset: outcome for outcomes in results for outcome in outcomes
    }
    report = JobReport([outcome_by_dataset[dataset] for dataset in loads])
    if report.failures:
        raise IncompleteJob(report) from report.failures[0].cause
    return report


def _attempt_load(
    spark: SparkSession,
    dataset: str,
    load: Load,
    journal: JobJournal | None,
    count_source: bool,
) -> DatasetOutcome:
    try:
        result = run_load(
            spark, load, journal.label(dataset) if journal else None, count_source
        )
        status = SKIPPED if result.ignored else LOADED
        outcome = DatasetOutcome(dataset, status, result.rows_read, result.rows_written)
        log.info("%s: wrote %d rows", dataset, result.rows_written)
    except Exception as error:
        outcome = DatasetOutcome(dataset, FAILED, cause=error)
        log.exception("%s: failed", dataset)
    if journal:
        journal.record(outcome)
    return outcome
