"""Tables kept current from a stream of nightly order exports.

Each micro-batch merges its orders into a table dealt by order id. A merge takes
all that is known about an order, so rows of past nights correct what was written
before, and repeated rows, other batch sizes and restarts change nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from emporium.operators import history
from emporium.operators.staging import stage_order_exports
from emporium.sources.keyed import KeyedTable
from emporium.streaming.jobs import run


def _merge_stream(exports: DataFrame, table: KeyedTable, derive: Callable[[DataFrame], DataFrame], known: list[str], checkpoint: str, continuous: bool):
    """Keep ``table`` equal to ``derive`` of all export rows so far; ``known`` are
    the columns that ``derive`` needs of its own former results."""

    def combine(stored: DataFrame | None, rows: DataFrame) -> DataFrame:
        rows = rows.select(*known)
        return derive(rows if stored is None else stored.select(*known).unionByName(rows))

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.merge(stage_order_exports(batch), combine)

    return run(exports.writeStream.foreachBatch(apply), checkpoint, continuous)


def stream_status_history(exports: DataFrame, table: KeyedTable, checkpoint: str, continuous: bool = False):
    """Keep every state of every order in ``table``, which is keyed by order_id.
    All exported nights are stored, also those that repeat a state: a late row
    between two of them opens the second one again. Read it with
    ``status_history``."""
    derive = lambda rows: history.with_validity(history.one_per_night(rows))
    return _merge_stream(exports, table, derive, ["order_id", "exported_at", *history.STATE], checkpoint, continuous)


def status_history(table: KeyedTable) -> DataFrame:
    """Each order's states and when they were valid."""
    return history.status_periods(table.read())


def stream_first_arrivals(exports: DataFrame, table: KeyedTable, checkpoint: str, continuous: bool = False):
    """Keep the first export of every order in ``table``, which is keyed by
    order_id. No order is too late to count. Read it with ``order_delays``."""
    known = ["order_id", "exported_at", "order_purchase_timestamp"]
    return _merge_stream(exports, table, history.first_arrivals, known, checkpoint, continuous)


def order_delays(table: KeyedTable) -> DataFrame:
    """Per purchase date, how many orders arrived late and when the last one did."""
    return history.order_delays(table.read())
