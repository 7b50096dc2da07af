"""Lease-based lock that prevents concurrent runs from writing to the same store."""

from __future__ import annotations

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError

from letwatch.sinks.files import ControlFile
from letwatch.sinks.store import TableStore

LEASE_SECONDS = 300.0


class RunActiveError(RuntimeError):
    """Raised when another run holds the lock on the store."""


@contextmanager
def exclusive_run(
    store: TableStore, lease_seconds: float = LEASE_SECONDS
) -> Iterator[None]:
    """Lock the store for the duration of the block, or raise `RunActiveError`.

    Each run creates the next numbered lock file, which only one run can do, and renews it with a
    heartbeat. If the run is killed, the heartbeat stops and the lock expires after `lease_seconds`.
    """
    lock_dir = f"{store.root}/_runs"

    def get_lock_file(name: int | str) -> ControlFile:
        return ControlFile(store.spark, f"{lock_dir}/{name}")

    file_names = ControlFile(store.spark, lock_dir).child_names()
    last_run_id = max((int(name) for name in file_names if name.isdigit()), default=0)
    is_unreleased = last_run_id and f"{last_run_id}.released" not in file_names
    if (
        is_unreleased
        and time.time() - get_lock_file(last_run_id).modified_at() < lease_seconds
    ):
        raise RunActiveError(f"run {last_run_id} is still active in {store.root}")

    lock = get_lock_file(last_run_id + 1)
    holder = {"application": store.spark.sparkContext.applicationId}
    try:
        lock.write(holder, overwrite=False)
    except Py4JJavaError as error:
        if lock.exists():
            raise RunActiveError(
                f"another run has just started in {store.root}"
            ) from error
        raise

    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(lease_seconds / 5):
            lock.write(holder)

    heartbeat = threading.Thread(target=renew_lease, daemon=True)
    heartbeat.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat.join()
        get_lock_file(f"{last_run_id + 1}.released").write(holder)
