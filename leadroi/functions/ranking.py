"""Top-one-per-group as an aggregate.

Picking a group's best row with ``min(struct(order keys..., payload...))`` runs as a
hash aggregate with map-side partial aggregation, so a group holding a third of all
rows is pre-reduced in every task instead of being sorted inside one task, as a
``row_number`` window would be.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_last(col: Column) -> list[Column]:
    """Order keys that sort NULL after every value."""
    return [col.isNull(), col]


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    payload: Sequence[str],
) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order``, carrying ``payload``.

    ``order`` must break every tie that matters; rows equal in ``order`` but different
    in ``payload`` are then decided by the payload values themselves.
    """
    names = [f"_o{i}" for i in range(len(order))]
    packed = F.struct(*[c.alias(n) for c, n in zip(order, names)], *[F.col(p) for p in payload])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])
