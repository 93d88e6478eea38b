"""Backfill the daily run for past dates in resumable batches."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date
from typing import NamedTuple
from urllib.parse import quote

from route_adherence.dataset import Dataset
from route_adherence.plans.daily_run import SUCCESS, run_daily
from route_adherence.sources import files, scratch

log = logging.getLogger(__name__)

# Each batch also reads up to a month of earlier visits, so larger batches amortize that lookback.
DATES_PER_BATCH = 62


class BackfillResult(NamedTuple):
    """The dates still pending and the process exit status."""

    pending: list[date]
    exit_status: int


def backfill(
    data: Dataset,
    run_dates: Iterable[date],
    outbox: str,
    *,
    name: str = "backfill",
    dates_per_batch: int = DATES_PER_BATCH,
    max_batches: int | None = None,
) -> BackfillResult:
    """Build and write the envelopes for multiple dates, using the current dimension tables.

    A date is checkpointed only after its envelopes are written, and reprocessing it overwrites them,
    so a backfill can be interrupted at any point and resumed under the same ``name``. A new name
    reprocesses every date. ``max_batches`` stops the run early, e.g. to fit a maintenance window.
    """
    if dates_per_batch < 1:
        raise ValueError("dates_per_batch must be at least 1")
    checkpoint_dir = files.join_path(outbox, "_backfills", quote(name, safe=""))
    completed = set(files.list_names(data.spark, checkpoint_dir))
    pending = sorted({day for day in run_dates if day.isoformat() not in completed})
    batch_count = 0
    while pending and batch_count != max_batches:
        batch = pending[:dates_per_batch]
        with scratch.scope():
            status = run_daily(data, batch, outbox).exit_status
        if status != SUCCESS:
            return BackfillResult(pending, status)
        for day in batch:
            files.write_text(
                data.spark, files.join_path(checkpoint_dir, day.isoformat())
            )
        pending = pending[dates_per_batch:]
        batch_count = batch_count + 1
        log.info(
            "Backfilled %s to %s; %d date(s) to go.", batch[0], batch[-1], len(pending)
        )
    return BackfillResult(pending, SUCCESS)
