"""Run and error logging for pipeline jobs."""

from __future__ import annotations

import json
import traceback
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.entities import to_ddl
from smeltery.errors import ConfigError, JobFailed, JobRefused
from smeltery.functions import log_text
from smeltery.sources.lake import Lake
from smeltery.sources.local import create_local_df
from smeltery.sources.logs import Log

SUCCESS = "SUCCESS"
FAILED = "FAILED"
# Legacy logs use both status values for failures.
FAILURE_STATUSES = (FAILED, "FAILURE")

CLUSTER_ID_SETTING = "spark.smeltery.clusterId"

_RUN_COLUMNS = dict.fromkeys(
    ("run_id", "pipeline_name", "environment", "cluster_id"), "string"
)
RUN_LOG_COLUMNS = {
    **_RUN_COLUMNS,
    "start_time": "timestamp",
    "end_time": "timestamp",
    "status": "string",
    "error_message": "string",
    "table_name": "string",
    "records_processed": "bigint",
    "info_json": "string",
}
_TRACEBACK_COLUMNS = ("traceback", "cause_traceback", "context_traceback")
ERROR_LOG_COLUMNS = {
    "ts_utc": "timestamp",
    **_RUN_COLUMNS,
    **dict.fromkeys(
        ("stage", "error_type", "error_message", "record", *_TRACEBACK_COLUMNS),
        "string",
    ),
    **dict.fromkeys(("file", "line", "function", "extra_ctx"), "string"),
}


def run_log_table(lake: Lake) -> Log:
    """Return the run log table, creating it if it does not exist."""
    return lake.log("run_log", to_ddl(RUN_LOG_COLUMNS))


def error_log_table(lake: Lake) -> Log:
    """Return the error log table, creating it if it does not exist."""
    return lake.log("error_log", to_ddl(ERROR_LOG_COLUMNS))


def new_run_id() -> str:
    return str(uuid.uuid4())


def to_run_log(events_df: DataFrame) -> DataFrame:
    """Convert legacy events, which store their details as a Python literal, to run log rows."""
    info_json = F.col("info_json")
    status = F.when(F.col("status").isin(*FAILURE_STATUSES), FAILED).otherwise(
        F.col("status")
    )
    derived_columns = {
        "status": status,
        "table_name": log_text.json_text(info_json, "table"),
        "records_processed": log_text.json_integer(info_json, "records_after"),
    }
    with_json_df = events_df.withColumn(
        "info_json", log_text.literal_to_json(F.col("additional_info"))
    )
    return with_json_df.withColumns(derived_columns).select(*RUN_LOG_COLUMNS)


def to_error_log(events_df: DataFrame) -> DataFrame:
    """Convert raw errors to log rows, truncating long text and extracting the innermost frame."""

    def null_if_empty(name: str, *empty_values: str) -> Column:
        return F.when(~F.col(name).isin("", *empty_values), F.col(name))

    derived_columns = {
        "cluster_id": null_if_empty("cluster_id"),
        "error_type": null_if_empty("error_type"),
        "error_message": log_text.truncate(null_if_empty("error_message")),
        "record": log_text.truncate(null_if_empty("record")),
        "extra_ctx": null_if_empty("extra_ctx", "{}"),
        **{name: log_text.truncate(F.col(name)) for name in _TRACEBACK_COLUMNS},
        **log_text.parse_frame_line(F.col("frame")),
    }
    with_frame_df = events_df.withColumn(
        "frame", log_text.last_frame_line(F.col("traceback"))
    )
    return with_frame_df.withColumns(derived_columns).select(*ERROR_LOG_COLUMNS)


class RunLog:
    """Writes the events and errors of a single job run to the lake's log tables."""

    def __init__(
        self,
        lake: Lake,
        pipeline_name: str,
        environment: str,
        run_id: str | None = None,
    ):
        self.run_id = run_id or new_run_id()
        self._lake = lake
        self._run = {
            "run_id": self.run_id,
            "pipeline_name": pipeline_name,
            "environment": environment,
            "cluster_id": lake.spark.conf.get(CLUSTER_ID_SETTING, "unknown"),
            "start_time": datetime.now(UTC),
        }

    def log_run(
        self,
        status: str,
        records_processed: int | None = None,
        info: Mapping[str, Any] | None = None,
        error_message: str | None = None,
    ) -> None:
        """Log a step's outcome. ``info`` is stored as JSON; its ``table`` sets ``table_name``."""
        event_df = self._row(
            RUN_LOG_COLUMNS,
            end_time=datetime.now(UTC),
            status=FAILED if status in FAILURE_STATUSES else status,
            error_message=error_message,
            table_name=(info or {}).get("table"),
            records_processed=records_processed,
            info_json=_as_json(info),
        )
        message = log_text.truncate(F.col("error_message"))
        run_log_table(self._lake).append(event_df.withColumn("error_message", message))

    def log_error(
        self,
        stage: str,
        error_type: str | None = None,
        error_message: str | None = None,
        record: str | None = None,
        exc: BaseException | None = None,
        extra_ctx: Mapping[str, Any] | None = None,
    ) -> None:
        """Log an error. ``exc`` supplies the tracebacks and the default error type and message."""
        exception_chain = (exc, exc.__cause__, exc.__context__) if exc else ()
        event_df = self._row(
            ERROR_LOG_COLUMNS,
            ts_utc=datetime.now(UTC),
            stage=stage,
            error_type=error_type or (exc and type(exc).__name__),
            error_message=error_message or (exc and str(exc)),
            record=record,
            extra_ctx=_as_json(extra_ctx),
            **{
                name: "".join(traceback.format_exception(error))
                for name, error in zip(_TRACEBACK_COLUMNS, exception_chain)
                if error
            },
        )
        error_log_table(self._lake).append(to_error_log(event_df))

    @contextmanager
    def stage(self, name: str, **context: Any) -> Iterator[None]:
        """If the block fails, log the error and a failed step, then raise :class:`JobFailed`."""
        try:
            yield
        except Exception as error:
            self.log_error(name, exc=error, extra_ctx=context)
            self.log_run(FAILED, info=context, error_message=str(error))
            error_class = JobRefused if isinstance(error, ConfigError) else JobFailed
            raise error_class(
                f"{self._run['pipeline_name']} failed at {name}: {error}"
            ) from error

    def _row(self, columns: Mapping[str, str], **values: Any) -> DataFrame:
        return create_local_df(
            self._lake.spark, [{**self._run, **values}], to_ddl(columns)
        )


def _as_json(details: Mapping[str, Any] | None) -> str | None:
    """Serialize ``details`` to JSON, falling back to its ``repr`` so that logging does not fail."""
    try:
        return json.dumps(details, ensure_ascii=False, default=str) if details else None
    except (TypeError, ValueError):
        return json.dumps({"text": repr(details)}, ensure_ascii=False)
