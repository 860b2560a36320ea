"""Publish all-or-nothing file exports at fixed paths for downstream tools.

An export is written to a staging folder. Once complete, the swap is journaled and then applied::

    <location>/<name>
    <location>/_exports/pending.json
    <location>/_exports/<time>-<random>/new/<name>
    <location>/_exports/<time>-<random>/previous/<name>

A swap takes two renames per name, and a run can stop between any two. An interrupted run rolls back
its renames. A killed run leaves its journal, which the next export or read uses to recover.
Progress is inferred from which paths exist, so a rollback can itself be interrupted and resumed.

On an object store a single rename can take minutes, so a running swap writes heartbeats and readers
wait while they continue. Recovery fences a stale swap by marking it as taken over first, so the
original run starts no further renames if it resumes.

This module never deletes anything; cleanup of old exports is left to a retention policy. Only one
job may export to a location at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from threading import Event, Lock, Thread
from time import sleep

from pyspark.sql import DataFrame, SparkSession

from martwright.parallel import run_concurrently
from martwright.sources import filesystem
from martwright.sources.frames import RowCounter

log = logging.getLogger(__name__)

Writer = Callable[[DataFrame, str], None]

PENDING_SWAP_FILE = "_exports/pending.json"
FINISHED, UNDONE = "finished", "undone"

# Heartbeat interval, and the timeout after which an inactive swap is considered abandoned.
PULSE_SECONDS, PATIENCE_SECONDS = 1.0, 5.0

_swap_lock = Lock()


@dataclass(frozen=True)
class ExportSwap:
    """A swap that replaces ``names`` at a location with the versions staged by ``run``."""

    spark: SparkSession
    location: str
    run: str
    names: list[str]

    @classmethod
    def pending(cls, spark: SparkSession, location: str) -> ExportSwap | None:
        """Return the swap started at a location but not yet committed or rolled back, if any."""
        root = location.rstrip("/")
        if not filesystem.exists(spark, f"{root}/{PENDING_SWAP_FILE}"):
            return None
        return cls(
            spark,
            root,
            **json.loads(filesystem.read_text(spark, f"{root}/{PENDING_SWAP_FILE}")),
        )

    def carry_out(self) -> None:
        """Publish all staged versions, or none of them."""
        with self._alive():
            try:
                self.begin()
                for move in self.remaining_moves():
                    if self._is_taken_over():
                        break
                    filesystem.move(self.spark, *move)
                if self._is_taken_over():
                    raise OSError(
                        f"another run has settled the export to {self.location}"
                    )
                self.finish()
            except BaseException:
                if not self._is_taken_over():
                    self.undo()
                raise

    def begin(self) -> None:
        """Write the swap's journal. Fails if another swap is pending."""
        journal = json.dumps({"run": self.run, "names": self.names})
        filesystem.create_text(
            self.spark, f"{self.location}/{PENDING_SWAP_FILE}", journal
        )

    def remaining_moves(self) -> list[tuple[str, str]]:
        """Return the (source, destination) renames still needed to complete the swap."""
        moves = []
        for staged, target, backup in map(self.paths, self.names):
            if filesystem.exists(self.spark, staged):
                if filesystem.exists(self.spark, target):
                    moves.append((target, backup))
                moves.append((staged, target))
        return moves

    def finish(self) -> None:
        """Commit the swap by archiving its journal once all renames are done."""
        filesystem.move(
            self.spark, f"{self.location}/{PENDING_SWAP_FILE}", self._record(FINISHED)
        )

    def undo(self) -> None:
        """Roll back to the previous versions, unless the swap is already committed."""
        if filesystem.exists(self.spark, self._record(FINISHED)):
            return
        for staged, target, backup in map(self.paths, reversed(self.names)):
            if not filesystem.exists(self.spark, staged):
                filesystem.move(self.spark, target, staged)
            if filesystem.exists(self.spark, backup):
                filesystem.move(self.spark, backup, target)
        if self == ExportSwap.pending(self.spark, self.location):
            filesystem.move(
                self.spark, f"{self.location}/{PENDING_SWAP_FILE}", self._record(UNDONE)
            )

    def signs_of_life(self) -> int:
        """Return the number of heartbeats written by the run that owns the swap."""
        return len(filesystem.list_names(self.spark, self._own("alive")))

    def take_over(self) -> None:
        """Create a fencing marker that tells the original run to stop if it is still active."""
        file_system, marker_path = filesystem.locate(
            self.spark, self._own("taken-over")
        )
        file_system.mkdirs(marker_path)

    def paths(self, name: str) -> tuple[str, str, str]:
        """Return the staging, target and backup paths for ``name``."""
        return (
            self._own(f"new/{name}"),
            f"{self.location}/{name}",
            self._own(f"previous/{name}"),
        )

    @contextmanager
    def _alive(self) -> Iterator[None]:
        stop_event = Event()

        def write_heartbeats() -> None:
            while not stop_event.wait(PULSE_SECONDS):
                filesystem.create_text(
                    self.spark, self._own(f"alive/{uuid.uuid4().hex}"), ""
                )

        thread = Thread(target=write_heartbeats, daemon=True)
        thread.start()
        try:
            yield
        finally:
            stop_event.set()
            thread.join()

    def _is_taken_over(self) -> bool:
        return filesystem.exists(self.spark, self._own("taken-over"))

    def _record(self, outcome: str) -> str:
        return self._own(f"{outcome}.json")

    def _own(self, name: str) -> str:
        return f"{self.location}/_exports/{self.run}/{name}"


def export(
    spark: SparkSession, location: str, frames: Mapping[str, DataFrame], writer: Writer
) -> dict[str, int]:
    """Replace ``<location>/<name>`` for every DataFrame, all or nothing, and return row counts."""
    recover_pending_swap(spark, location)
    swap, row_counts = stage(spark, location, frames, writer)
    with _swap_lock:
        swap.carry_out()
    log.info("exported to %s: %s", swap.location, row_counts)
    return row_counts


def stage(
    spark: SparkSession, location: str, frames: Mapping[str, DataFrame], writer: Writer
) -> tuple[ExportSwap, dict[str, int]]:
    """Write DataFrames to staging. Return the swap that publishes them and their row counts."""
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    swap = ExportSwap(spark, location.rstrip("/"), run_id, list(frames))

    def write_staged(name: str) -> int:
        counter, (staged, _, _) = RowCounter(frames[name]), swap.paths(name)
        writer(counter.frame, staged)
        if not filesystem.exists(spark, staged):
            raise FileNotFoundError(f"nothing was written for {name}")
        return counter.total(frames[name])

    return swap, run_concurrently(spark, frames, write_staged)


def recover_pending_swap(spark: SparkSession, location: str) -> str | None:
    """Recover the swap left by a killed run, if any. Return ``FINISHED``, ``UNDONE`` or None.

    The swap is committed if all its renames completed, and rolled back otherwise.
    """
    with _swap_lock:
        previous_state = None
        while swap := ExportSwap.pending(spark, location):
            moves = swap.remaining_moves()
            state = swap, moves, swap.signs_of_life()
            if previous_state == state:
                swap.take_over()
                recover, outcome = (
                    (swap.undo, UNDONE) if moves else (swap.finish, FINISHED)
                )
                recover()
                log.warning(
                    "the stopped export %s to %s was %s", swap.run, location, outcome
                )
                return outcome
            previous_state = state
            sleep(PATIENCE_SECONDS)
    return None
