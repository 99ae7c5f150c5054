"""As-of lookup: the dated record nearest to an anchor date, per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEFORE = "before"              # latest event strictly before the anchor
ON_OR_AFTER = "on_or_after"    # earliest event on or after the anchor


def nearest_to_anchor(events: DataFrame, anchors: DataFrame, key: str, event_date: str,
                      anchor_date: str, payload: Sequence[str], direction: str) -> DataFrame:
    """For each key, the payload of the event nearest to the key's anchor date.

    ``events`` should hold one row per key and date (aggregate raw rows
    first); ``anchors`` one row per key. The nearest event is picked with a
    min/max over a (date, payload) struct, which aggregates partially before
    the shuffle instead of ranking every row of a key in one task.
    Returns ``key``, ``event_date`` and the payload columns.
    """
    ev = F.col(event_date)
    anchor = F.col(anchor_date)
    if direction == BEFORE:
        keep, pick = ev < anchor, F.max
    elif direction == ON_OR_AFTER:
        keep, pick = ev >= anchor, F.min
    else:
        raise ValueError(f"unknown direction {direction!r}")
    nearest = pick(F.struct(ev.alias(event_date), *[F.col(c) for c in payload]))
    return (events.join(anchors, key)
            .filter(keep)
            .groupBy(key)
            .agg(nearest.alias("_nearest"))
            .select(key, "_nearest.*"))
