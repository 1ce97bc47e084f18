"""Size-checked joins with derived lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.session import checkpoint_root
from botsieve.sources.tables import task_count


def broadcast_if_small(df: DataFrame, max_rows: int | None) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder, count it, and mark it for
    broadcast when it holds at most ``max_rows`` rows.

    The count is of the materialised table, so the size is known before any
    join plans around it; above the bound the table is joined by a shuffle.
    Streaming inputs, and ``max_rows=None``, are returned unchanged.
    """
    if max_rows is None or df.isStreaming:
        return df
    checkpoint_root(df.sparkSession)
    materialised = df.checkpoint()
    if materialised.count() <= max_rows:
        return F.broadcast(materialised)
    return materialised


# Largest lookup of a key and a few flags (about 60 bytes a row) that ``join_lookup`` ships to every task.
SHIPPED_ROWS = 500_000


def join_lookup(rows: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Left join of many ``rows`` with a ``lookup``, in tasks whose size does not grow with the table.

    The lookup is materialised and counted. A small one is broadcast, and the
    rows are not shuffled; with a large one, both are dealt by ``keys`` to as
    many tasks as the rows need.
    """
    checkpoint_root(rows.sparkSession)
    materialised = lookup.checkpoint()
    if materialised.count() <= SHIPPED_ROWS:
        return rows.join(F.broadcast(materialised), keys, "left")
    tasks = task_count(rows)
    return rows.repartition(tasks, *keys).join(materialised.repartition(tasks, *keys), keys, "left")
