"""Track a job run against a warehouse: its data quality checks, audit rows and completed steps."""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.operators.frames import union_by_name
from tallyhouse.schemas import AUDIT_TABLE, CHECKS_TABLE
from tallyhouse.storage.audit import log_load
from tallyhouse.storage.warehouse import Verifier, Warehouse

logger = logging.getLogger(__name__)


class CheckFailed(Exception):
    """Raised when a blocking check fails, which prevents its load from being published."""


@dataclass(frozen=True)
class Check:
    """A data quality check: a small DataFrame of findings and the SQL `requirement` each row must satisfy.

    A check that is not `blocking` is recorded but never fails the load.
    """

    name: str
    findings: DataFrame
    requirement: str = "true"
    blocking: bool = True


type Checks = Callable[[DataFrame], Sequence[Check]]


@dataclass(frozen=True)
class Run:
    """A warehouse and the run ID that labels every write to it. Reuse the ID to resume an interrupted run."""

    warehouse: Warehouse
    id: str = field(default_factory=lambda: uuid.uuid4().hex)
    _figures: dict[str, dict] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def start(cls, warehouse: Warehouse, run_id: str | None = None) -> "Run":
        """Start a new run, or resume an interrupted one, and log its ID."""
        run = cls(warehouse, run_id) if run_id else cls(warehouse)
        logger.info(
            "Run id: %s. If this run stops, start it again under that id.", run.id
        )
        return run

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Run":
        """Create a run against a new, empty warehouse in the cluster's shared scratch directory."""
        return cls(Warehouse.in_scratch(spark))

    def has_loaded(self, table: str) -> bool:
        """Return whether any attempt of this run has published its load of the table."""
        return self.warehouse.has_load(table, self.id)

    def has_logged(self, step: str) -> bool:
        """Return whether any attempt of this run has written the step's audit row."""
        return self.warehouse.has_load(AUDIT_TABLE, self._audit_label(step))

    def check(self, table: str, checks: Sequence[Check]) -> None:
        """Evaluate the checks together, persist their results, and raise `CheckFailed` if a blocking check fails."""
        results_df = union_by_name(
            check.findings.select(
                *alias_columns(
                    run_id=F.lit(self.id),
                    table_name=F.lit(table),
                    check_name=F.lit(check.name),
                    passed=f"coalesce({check.requirement}, false)",
                    blocking=F.lit(check.blocking),
                    findings="to_json(struct(*))",
                    checked_at="localtimestamp()",
                )
            )
            for check in checks
        )
        attempt_id = uuid.uuid4().hex
        self.warehouse.append(CHECKS_TABLE, results_df, label=attempt_id)
        results = self.warehouse.read_loads(CHECKS_TABLE, attempt_id).collect()
        for row in results:
            level, status = (
                (logging.INFO, "PASS") if row.passed else (logging.WARNING, "FAIL")
            )
            logger.log(
                level, "%s %s: %s %s", status, table, row.check_name, row.findings
            )
        if failures := [row for row in results if row.blocking and not row.passed]:
            raise CheckFailed(
                "; ".join(
                    f"{table}: {row.check_name} {row.findings}" for row in failures
                )
            )
        self._figures.update(
            {row.check_name: json.loads(row.findings) for row in results}
        )

    def figures(self, check_name: str) -> dict:
        """Return a single-row check's metrics by column name, or an empty dict if this attempt has not run it."""
        return self._figures.get(check_name, {})

    def verifier(self, table: str, build_checks: Checks) -> Verifier:
        """Return a `verify` callback for a warehouse write that runs the checks on the written rows."""
        return lambda written: self.check(table, build_checks(written))

    def log(self, step: str, source: DataFrame | int, output: DataFrame | int) -> None:
        """Append the step's audit row from DataFrames or known row counts, unless an earlier attempt already did."""
        log_load(self.warehouse, step, source, output, label=self._audit_label(step))

    def findings(self, check_name: str, schema: str) -> DataFrame:
        """Return this run's distinct findings for a check, parsed from JSON using `schema`."""
        run_results = self.warehouse.read(CHECKS_TABLE).filter(
            F.col("run_id") == self.id
        )
        check_results = run_results.filter(F.col("check_name") == check_name)
        return (
            check_results.select(F.from_json("findings", schema).alias("found"))
            .select("found.*")
            .distinct()
        )

    def audit_rows(self, *steps: str) -> DataFrame:
        """Return the audit rows that this run logged for the given steps."""
        return self.warehouse.read_loads(
            AUDIT_TABLE, *(self._audit_label(step) for step in steps)
        )

    def _audit_label(self, step: str) -> str:
        return f"{self.id}: {step}"
