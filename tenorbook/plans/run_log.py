"""Record job outcomes in the run log."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorbook.errors import RunError, format_error
from tenorbook.functions.dates import local_timestamp_literal
from tenorbook.sources.frames import create_local_df
from tenorbook.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RunLogger:
    """Logs run outcomes, using the logger's creation time as the start time."""

    warehouse: Warehouse
    procedure: str
    started: datetime = field(default_factory=datetime.now)

    def last_id(self) -> int:
        latest = (
            self.warehouse.run_log.read()
            .select("log_id")
            .orderBy(F.desc("log_id"))
            .first()
        )
        return latest.log_id if latest else 0

    def append(self, runs: DataFrame) -> None:
        """Log ``runs`` (``log_id``, ``process_dt``, ``error_log``) with the end time set to now."""
        run_metadata = {
            "procedure_name": F.lit(self.procedure),
            "start_time": local_timestamp_literal(self.started),
            "end_time": local_timestamp_literal(datetime.now()),
            "is_successful": F.isnull("error_log"),
        }
        self.warehouse.run_log.append(runs.withColumns(run_metadata))

    def record(
        self, errors: Mapping[date | None, str | None], last_id: int | None = None
    ) -> None:
        """Log one row per date, marked successful unless it has an error message."""
        last_id = self.last_id() if last_id is None else last_id
        runs = [
            (log_id, *run) for log_id, run in enumerate(errors.items(), last_id + 1)
        ]
        ddl = "log_id bigint, process_dt date, error_log string"
        self.append(create_local_df(self.warehouse.spark, runs, ddl).coalesce(1))

    @contextmanager
    def recording_failure(
        self, context: str, process_dt: date | None = None
    ) -> Iterator[None]:
        """Log and re-raise any unhandled exception from the block."""
        try:
            yield
        except RunError as error:
            self.record({process_dt: str(error)})
            raise
        except Exception as error:
            message, _, detail = str(error).strip().partition("\n")
            error_log = format_error(
                f"{type(error).__name__}: {message}", detail.strip(), context
            )
            self.record({process_dt: error_log})
            raise
