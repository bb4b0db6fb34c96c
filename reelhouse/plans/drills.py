"""Recovery drill: fail a refresh between its core and history commits, restart it, and verify the published versions."""

from collections.abc import Iterable
from contextlib import suppress
from datetime import datetime

from reelhouse.errors import IntegrityError
from reelhouse.plans.refresh import refresh
from reelhouse.sources.tables import StagedWrite, CommitMetadata
from reelhouse.sources.warehouse import HistoryTable, Warehouse


class InjectedFailure(Exception):
    """Raised by the drill to simulate a crash."""


class _FaultInjectingHistory(HistoryTable):
    def publish(
        self,
        staged_write: StagedWrite | None,
        drop: Iterable[str] = (),
        notes: CommitMetadata | None = None,
    ) -> None:
        raise InjectedFailure(f"stopped with unpublished files in {self.path}")


class FaultInjectingWarehouse(Warehouse):
    """A warehouse that fails every job after its history files are written but before they are published."""

    @property
    def history(self) -> HistoryTable:
        return _FaultInjectingHistory(self.spark, self.path("video_history"))


def run_refresh_recovery_drill(
    warehouse: Warehouse, started_at: datetime, restarted_at: datetime
) -> None:
    """Fail a refresh, restart it, then rerun it to check idempotency. Verify table versions after each attempt."""
    run_id = started_at.isoformat()
    core_version = warehouse.core.version
    history_version = warehouse.history.version

    def verify_versions(expected_core: int, expected_history: int, stage: str) -> None:
        if (warehouse.core.version, warehouse.history.version) != (
            expected_core,
            expected_history,
        ):
            raise IntegrityError(f"unexpected table versions after the {stage}")

    with suppress(InjectedFailure):
        refresh(FaultInjectingWarehouse(**vars(warehouse)), started_at, run_id)
    verify_versions(core_version + 1, history_version, "stop")
    for stage in ("restart", "second restart"):
        refresh(warehouse, restarted_at, run_id)
        verify_versions(core_version + 1, history_version + 1, stage)
