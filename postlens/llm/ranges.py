"""Running totals and list ranking over tables of any size, in sorted ranges.

A sorted table is kept as it lies in its tasks, so a group that holds most of
the rows is spread over many of them. Each task adds up its own part, and a row
for each task and group tells what came before.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import cut_lineage

TASK, ROW = "_task", "_row"
LINKS_PER_TASK = 200_000


def in_ranges(df: DataFrame, order: Sequence[Column | str], keep: Sequence[Column | str] = ("*",)) -> DataFrame:
    """The columns ``keep`` of ``df``, sorted by ``order``, with each row's task and place, for ``running_totals``."""
    return cut_lineage(df.orderBy(*order).select(*keep, F.spark_partition_id().alias(TASK), F.monotonically_increasing_id().alias(ROW)))


def running_totals(rows: DataFrame, totals: dict[str, Column], group: Sequence[str] = ()) -> DataFrame:
    """Add the sums of ``totals`` over each row and those before it in its group.

    ``rows`` comes from ``in_ranges``, sorted by ``group`` first. Groups have no
    nulls, and sums must fit a long.
    """
    group = list(group)
    before = {f"_before_{name}": name for name in totals}
    part = rows.groupBy(TASK, *group).agg(*[F.sum(value).alias(b) for b, value in zip(before, totals.values(), strict=True)])
    earlier = Window.partitionBy(*group).orderBy(TASK).rowsBetween(Window.unboundedPreceding, -1)
    # A group that goes on from an earlier task is the first one of its task: at most one row for each task.
    carried = part.select(TASK, *group, *[F.sum(b).over(earlier).alias(b) for b in before]).where(F.col(next(iter(before))).isNotNull())
    inside = Window.partitionBy(TASK, *group).orderBy(ROW).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumns({name: F.sum(value).over(inside) for name, value in totals.items()})
    joined = summed.join(F.broadcast(carried), [TASK, *group], "left")
    return joined.withColumns({name: F.col(name) + F.coalesce(b, F.lit(0)) for b, name in before.items()}).drop(*before)


def list_positions(links: DataFrame) -> DataFrame:
    """(item, position) of a linked list given as (item, next); the first item has position 0, and the last one's next is null.

    Tasks first follow the links that stay within a range of items, so lists
    whose neighbours have close numbers shrink to few stretches. The distances
    of the stretches to the end then double with each step.
    """

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [pdf for pdf in batches if len(pdf)]
        if not parts:
            return
        pdf = pd.concat(parts).sort_values("item", ignore_index=True)
        item, after = pdf["item"].to_numpy(), pdf["next"].fillna(-1).to_numpy(dtype=np.int64)
        place = np.minimum(np.searchsorted(item, after), len(item) - 1)
        inside = item[place] == after
        jump, steps = np.where(inside, place, np.arange(len(item))), inside.astype(np.int64)
        while (jump[jump] != jump).any():
            steps, jump = steps + steps[jump], jump[jump]
        yield pd.DataFrame({"item": item, "stretch": item[jump], "steps": steps, "beyond": after[jump]})

    n = links.count()
    tasks = max(1, -(-n // LINKS_PER_TASK))
    followed = cut_lineage(links.repartitionByRange(tasks, "item").mapInPandas(
        follow, "item long, stretch long, steps long, beyond long"))
    entered = followed.select(F.col("item").alias("beyond"), F.col("stretch").alias("to"), (F.col("steps") + 1).alias("far"))
    ends = cut_lineage(followed.where("item = stretch").join(entered, "beyond", "left").select(
        "stretch", "to", F.coalesce("far", F.lit(0)).alias("far")))
    while not ends.where("to is not null").isEmpty():
        ahead = ends.select(F.col("stretch").alias("to"), F.col("to").alias("on"), F.col("far").alias("more"))
        ends = cut_lineage(ends.join(ahead, "to", "left").select(
            "stretch", F.col("on").alias("to"), (F.col("far") + F.coalesce("more", F.lit(0))).alias("far")))
    return followed.join(ends, "stretch").select("item", (F.lit(n - 1) - F.col("steps") - F.col("far")).alias("position"))
