"""Lease-based distributed locks that coordinate which run loads each dataset, using only shared storage.

A run writes its own lease request (a bid) and then checks for competing ones. If two runs overlap, the one that checks
last always sees the other's bid, so they cannot both acquire the lease. A run removes only its own bids and renews them
while it is alive. Bids left by a killed run are ignored once they are older than the lease duration.
"""

from __future__ import annotations

import logging
import random
import threading
import time
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from tidewright.session import run_concurrently
from tidewright.sources.folders import HadoopFolder, ManagedFolder

logger = logging.getLogger(__name__)

LEASE_SECONDS = 600
RENEWALS_PER_LEASE = 10

# Runs that request a lease at the same time both back off, then retry after a random delay of up to this long.
TIE_PAUSE_SECONDS = 0.5
TIE_ATTEMPTS = 20

_BIDDING, _HOLDING = "bidding", "holding"


@contextmanager
def acquire_leases(spark: SparkSession, folders: Iterable[str]) -> Iterator[set[str]]:
    """Lease the ``folders`` that no other run holds and yield them. Leases are released on exit, even on failure."""
    leases: dict[str, ManagedFolder] = {}
    with ExitStack() as exit_stack:

        def acquire(folder: str) -> None:
            if lease := _try_acquire_lease(spark, folder):
                exit_stack.callback(lease.remove)
                leases[folder] = lease

        run_concurrently(spark, *(partial(acquire, folder) for folder in folders))
        stop_event = threading.Event()
        renewal_thread = threading.Thread(
            target=_renew_leases, args=(list(leases.values()), stop_event), daemon=True
        )
        renewal_thread.start()
        exit_stack.callback(renewal_thread.join)
        exit_stack.callback(stop_event.set)
        yield set(leases)


def _try_acquire_lease(spark: SparkSession, folder: str) -> ManagedFolder | None:
    for _ in range(TIE_ATTEMPTS):
        with ExitStack() as rollback_stack:
            lease = ManagedFolder(spark, folder, "run-")
            lease.remove_on_exit()
            rollback_stack.callback(lease.remove)
            lease.touch(_BIDDING)
            if not (
                competing_states := _get_competing_lease_states(
                    HadoopFolder(spark, folder), lease
                )
            ):
                lease.touch(_HOLDING)
                rollback_stack.pop_all()
                return lease
        if _HOLDING in competing_states:
            break
        time.sleep(random.uniform(0, TIE_PAUSE_SECONDS))
    return None


def _get_competing_lease_states(folder: HadoopFolder, lease: ManagedFolder) -> set[str]:
    """Return the states of other runs' unexpired leases, using the new bid's mtime as the storage's current time."""
    mtimes = folder.modification_seconds("run-*/*")
    expiry_cutoff = mtimes.pop(f"{lease.name}/{_BIDDING}") - LEASE_SECONDS
    return {
        path.rpartition("/")[2]
        for path, mtime in mtimes.items()
        if mtime > expiry_cutoff
    }


def _renew_leases(bids: list[ManagedFolder], ended: threading.Event) -> None:
    while not ended.wait(LEASE_SECONDS / RENEWALS_PER_LEASE):
        for lease in bids:
            try:
                lease.touch(_HOLDING)
            except Py4JError:
                logger.warning(
                    "could not renew the claim %s; trying again later",
                    lease.path,
                    exc_info=True,
                )
