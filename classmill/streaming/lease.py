"""A file-based lease that allows one active run per output folder, across sessions and machines.

The holder owns the highest-numbered file in the lease folder and rewrites it every second as a heartbeat. A contender
that sees the file change is rejected. If the holder crashes, the heartbeat stops, and once the lease expires a
contender acquires the next number. Only one contender can succeed in creating that file.

Failed renewals are retried. A holder loses the lease permanently once it finds a higher number, or has not renewed for
most of the expiry period.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from classmill.workspace import resolve_hadoop_path

RENEWAL_SECONDS = 1.0
EXPIRY_SECONDS = 30.0
# The rest of the expiry period is a safety margin for shutdown and clock skew.
LEASE_VALIDITY_FRACTION = 2 / 3


class RunInProgress(RuntimeError):
    """Another run holds the lease."""


class LeaseLost(RuntimeError):
    """The lease was taken over by another run or is about to expire."""


class Lease:
    """A lease stored in `folder`. The constructor acquires it, or raises `RunInProgress` if it is already held."""

    def __init__(self, spark: SparkSession, folder: str):
        self._filesystem, self._folder = resolve_hadoop_path(spark, folder)
        self._filesystem.mkdirs(self._folder)
        self.number = self._next_number()
        self.lost = threading.Event()
        self._own = resolve_hadoop_path(spark, f"{folder}/{self.number}")[1]
        self._renewed_at = time.time()
        # Hadoop's local file system checks and creates in two steps; the JDK's own call is atomic.
        if self._filesystem.getUri().getScheme() == "file":
            acquired = self._filesystem.pathToFile(self._own).createNewFile()
        else:
            acquired = self._filesystem.createNewFile(self._own)
        if not acquired:
            raise RunInProgress(
                f"a run is already active: it has just taken the lease in {folder}"
            )

    def check(self) -> None:
        """Raise `LeaseLost` unless this is still the only holder."""
        is_stale = (
            time.time() - self._renewed_at > LEASE_VALIDITY_FRACTION * EXPIRY_SECONDS
        )
        if self.lost.is_set() or is_stale or self._newest()[0] > self.number:
            self.lost.set()
            raise LeaseLost(
                f"the lease in {self._folder.toString()} is lost, so this run must write nothing more"
            )

    def keep_until(self, stop_event: threading.Event) -> None:
        """Renew the lease until `stop_event` is set or the lease is lost."""
        while not (stop_event.wait(RENEWAL_SECONDS) or self.lost.is_set()):
            with suppress(Py4JError, LeaseLost):
                started_at = time.time()
                self.check()
                self._touch()
                self._renewed_at = started_at

    def give_up(self) -> None:
        """Release the lease by deleting this holder's file."""
        self._filesystem.delete(self._own, False)

    def _touch(self) -> None:
        self._filesystem.create(self._own, True).close()

    def _newest(self) -> tuple[int, int]:
        files = self._filesystem.listStatus(self._folder)
        return max(
            [
                (int(file.getPath().getName()), file.getModificationTime())
                for file in files
            ],
            default=(0, 0),
        )

    def _next_number(self) -> int:
        """Poll the latest lease until it is released or expires, then return the next lease number."""
        first_seen = None
        while True:
            number, renewed_at = latest = self._newest()
            if time.time() - renewed_at / 1000 > EXPIRY_SECONDS:
                return number + 1
            if latest != (first_seen := first_seen or latest):
                raise RunInProgress(
                    f"a run is already active: it is renewing the lease in {self._folder.toString()}"
                )
            time.sleep(RENEWAL_SECONDS / 4)


@contextmanager
def lease(spark: SparkSession, folder: str) -> Iterator[Lease]:
    """Hold the lease in `folder` for the duration of the block, or raise `RunInProgress`."""
    active_lease = Lease(spark, folder)
    stop_event = threading.Event()
    renewal_thread = threading.Thread(
        target=active_lease.keep_until, args=[stop_event], daemon=True
    )
    renewal_thread.start()
    try:
        yield active_lease
    finally:
        stop_event.set()
        renewal_thread.join()
        active_lease.give_up()
