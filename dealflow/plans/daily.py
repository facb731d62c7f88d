"""The daily sync pipeline: load, build, check, export, publish.

Each stage persists its output and then its state. Restarting a run skips completed stages, so an interrupted
run resumes where it stopped and a finished one sends nothing more. A failed check aborts the run
before anything is exported; the next attempt then starts from scratch to pick up the corrected input.
"""

import logging
from datetime import datetime, timezone
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dealflow.crm.client import CrmClient
from dealflow.crm.delivery import Delivery
from dealflow.functions.deals import DEFAULT_RULES, DealRules
from dealflow.plans.marts import build_models, to_deals
from dealflow.plans.quality import check_models
from dealflow.session import create_literal_df
from dealflow.sources.deal_files import DealExport
from dealflow.sources.inputs import Staging, read_staging
from dealflow.sources.shop_files import load_shop_lines, read_shop_files
from dealflow.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_STAGE_SCHEMA = "run_id string, stage string, state string, row_count bigint"
_OUTCOME_SCHEMA = "title string, status string, value int, http_status int, ok boolean, response string"


class SyncResult(NamedTuple):
    """Whether the checks passed, the state of each stage, and the delivery outcome of each published deal."""

    passed: bool
    stages: DataFrame
    outcomes: DataFrame


class StageLog:
    """Tracks progress in the `sync_stages` table, with one row per recorded stage of the latest run.

    Without a `run_id`, it resumes an interrupted run regardless of its start date, or else uses today's date.
    """

    def __init__(self, warehouse: Warehouse, run_id: str | None = None):
        self._table = warehouse.table("sync_stages")
        self._lock = Lock()
        stored_rows = self._table.read().collect() if self._table.exists() else []
        interrupted = stored_rows and all(row.stage != "publish" for row in stored_rows)
        self.run_id = run_id or (stored_rows[0].run_id if interrupted else _today())
        resumable = all(
            row.run_id == self.run_id and row.state == "done" for row in stored_rows
        )
        self._states = {
            row.stage: (row.state, row.row_count) for row in stored_rows if resumable
        }
        if not resumable:
            # Clear the log: the previous run's tables are about to be overwritten, so it must not be resumed later.
            self.record({})

    def is_done(self, stage: str) -> bool:
        """Return whether this run has completed the stage."""
        return stage in self._states and self._states[stage][0] == "done"

    def row_count(self, stage: str) -> int:
        """Return the row count of a recorded stage."""
        return self._states[stage][1]

    def record(self, states: dict[str, tuple[str, int]]) -> None:
        """Persist the state and row count of the given stages."""
        with self._lock:
            self._states.update(states)
            self._table.replace(self.rows().coalesce(1))
        for stage, (state, row_count) in states.items():
            logger.info("run %s: %s %s (%d)", self.run_id, stage, state, row_count)

    def rows(self) -> DataFrame:
        """Return the stages recorded so far."""
        rows = [
            (self.run_id, stage, *outcome) for stage, outcome in self._states.items()
        ]
        return create_literal_df(self._table.spark, rows, _STAGE_SCHEMA)


class DailySync:
    """A single sync run. `run_id` defaults to the id of an interrupted run, or else today's UTC date."""

    def __init__(
        self,
        warehouse: Warehouse,
        client: CrmClient,
        run_id: str | None = None,
        rules: DealRules = DEFAULT_RULES,
    ):
        self.warehouse = warehouse
        self.client = client
        self.run_id = run_id
        self.rules = rules

    def from_files(self, input_dir: str) -> SyncResult:
        """Run all stages, starting by loading the shop's CSV files."""
        log = StageLog(self.warehouse, self.run_id)
        if log.is_done("load"):
            staging = Staging(
                *(
                    self.warehouse.table(f"stg_{entity}").read()
                    for entity in Staging._fields
                )
            )
        else:
            load_result = load_shop_lines(
                read_shop_files(self.warehouse.spark, input_dir), self.warehouse
            )
            log.record({"load": ("done", load_result.all_lines().count())})
            staging = load_result.staging
        return self._run(staging, log)

    def from_staging(self, staging: Staging) -> SyncResult:
        """Run the stages that follow the load."""
        return self._run(staging, StageLog(self.warehouse, self.run_id))

    def _run(self, staging: Staging, log: StageLog) -> SyncResult:
        if not log.is_done("checks"):
            self._build_and_check(staging, log)
        passed = log.is_done("checks")
        outcomes = create_literal_df(self.warehouse.spark, [], _OUTCOME_SCHEMA)
        if passed:
            outcomes = self._publish(self._export(log), log).select(*outcomes.columns)
        return SyncResult(passed, log.rows().drop("run_id"), outcomes)

    def _build_and_check(self, staging: Staging, log: StageLog) -> None:
        def materialize_model(name: str, df: DataFrame) -> DataFrame:
            table = self.warehouse.table(name)
            if log.is_done(name):
                return table.read()
            observation = Observation()
            materialized = table.replace(
                df.observe(observation, F.count("*").alias("rows"))
            )
            log.record({name: ("done", observation.get["rows"])})
            return materialized

        result = check_models(
            build_models(staging, self.rules, materialize_model),
            self.warehouse,
            self.rules,
        )
        if result.passed:
            log.record({"checks": ("done", 0)})
        else:
            log.record(
                {
                    "checks": ("failed", result.failed),
                    "export": ("skipped", 0),
                    "publish": ("skipped", 0),
                }
            )

    def _export(self, log: StageLog) -> DataFrame:
        export = DealExport(self.warehouse)
        if not log.is_done("export"):
            export.write(to_deals(self.warehouse.table("deal_mart").read()))
            log.record({"export": ("done", log.row_count("deal_mart"))})
        return export.read()

    def _publish(self, records: DataFrame, log: StageLog) -> DataFrame:
        outcomes = Delivery(self.warehouse, "daily", self.client).send(
            records, label=log.run_id
        )
        if not log.is_done("publish"):
            log.record({"publish": ("done", log.row_count("export"))})
        return outcomes


def _today() -> str:
    return datetime.now(timezone.utc).date().isoformat()


def daily_sync_gate(
    spark: SparkSession, data_dir: str, client: CrmClient, warehouse: str | None = None
) -> DataFrame:
    """Run the daily sync on the existing staging tables and return the state of each stage."""
    sync = DailySync(Warehouse(spark, warehouse), client)
    return sync.from_staging(read_staging(spark, data_dir)).stages
