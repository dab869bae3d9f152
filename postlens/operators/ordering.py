"""Top-k, ranks and exact quantiles that stay distributed.

* ``top_k``: a global ``orderBy().limit(k)`` is planned as
  TakeOrderedAndProject: every partition keeps its own k best rows and only
  those are merged, so no shuffle of the full input. The rank is numbered over
  the k survivors only.
* ``top_k_per_group``: ``row_number() <= k`` per group; Spark inserts a partial
  group limit before the shuffle, so even a group holding a third of all rows
  sends at most k rows per map task.
* ``positions``: the exact 1-based position of every row in a total order,
  optionally within groups. A window without partitioning would pull all rows
  into one task; instead the rows are range-partitioned by the sort (a hot
  group is split across many tasks), numbered inside each task, frozen with a
  reliable checkpoint, and shifted by per-task offsets computed from a table of
  one row per (task, group).
* ``exact_quantiles``: linear-interpolation quantiles, bracketed by approximate ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import cut_lineage

ACCURACY = 10_000  # of approximate percentiles: the greatest error in rank is one part of so many
_LOCAL_BITS = 33  # monotonically_increasing_id = (task index << 33) + row index in task


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The k first rows under ``order`` (which must be total), numbered from 1."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The k first rows of each group under ``order``, numbered from 1 per group."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast("long"))


def positions(df: DataFrame, order: Sequence[Column], group: Sequence[str] = (),
              pos_col: str = "position") -> DataFrame:
    """Add the exact 1-based position of each row in ``order`` within ``group``.

    ``order`` must be total within a group (end it with a unique key) for the
    positions to be deterministic.
    """
    group = list(group)
    sorted_rows = df.orderBy(*[F.col(g).asc_nulls_first() for g in group], *order)
    tagged = sorted_rows.withColumns(
        {"_task": F.spark_partition_id().cast("long"), "_mid": F.monotonically_increasing_id()}
    ).withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_task"), _LOCAL_BITS))
    frozen = cut_lineage(tagged.drop("_mid"))

    per_task = frozen.groupBy("_task", *group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    before = Window.partitionBy(*group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per (task, group): rename the keys so the join back is unambiguous.
    keys = ["_task", *group]
    renamed = offsets.select(*[F.col(k).alias(f"_o{i}") for i, k in enumerate(keys)],
                             (F.col("_before") - F.col("_first") + 1).alias("_shift"))
    cond = [F.col(k).eqNullSafe(F.col(f"_o{i}")) for i, k in enumerate(keys)]
    out = frozen.join(renamed, on=cond, how="inner").select(
        *frozen.columns, (F.col("_shift") + F.col("_local")).alias(pos_col)
    )
    return out.drop("_task", "_local")


def exact_quantiles(df: DataFrame, value_col: str, quantiles: dict[str, float], group: Sequence[str] = (),
                    count_col: str = "non_null", also: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Exact quantiles of the non-null values of ``value_col`` per group.

    Quantile q interpolates linearly between the sorted values at zero-based
    positions floor((n-1)q) and ceil((n-1)q). Returns one row per group with a
    non-null value: the group columns, ``count_col``, the aggregates ``also``
    of the values, and one column per name in ``quantiles``.

    Nothing is sorted as a whole. Approximate percentiles bracket each quantile
    between two values; a second pass counts the rows outside the bracket and,
    per distinct value, those inside. A bracket holds a few ten-thousandths of
    the rows, and any number of equal values is one row.
    """
    if not group:
        return exact_quantiles(df.withColumn("_all", F.lit(0)), value_col, quantiles, ["_all"], count_col, also).drop("_all")
    group, also = list(group), also or {}
    values = df.select(*group, F.col(value_col).alias("_v")).where(F.col("_v").isNotNull())
    shares = [min(1.0, max(0.0, q + side * 2 / ACCURACY)) for q in quantiles.values() for side in (-1, 1)]
    first = values.groupBy(*group).agg(
        F.count("_v").alias(count_col), *[fn(F.col("_v")).alias(name) for name, fn in also.items()],
        F.percentile_approx("_v", shares, ACCURACY).alias("_cuts")).where(F.col(count_col) > 0)

    keys = [F.col(g).alias(f"_g{i}") for i, g in enumerate(group)]
    same_group = [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(group)]
    placed = []
    for i in range(len(quantiles)):
        side = F.when(F.col("_v") < F.get("_cuts", F.lit(2 * i)), -1).when(F.col("_v") > F.get("_cuts", F.lit(2 * i + 1)), 1).otherwise(0)
        placed.append(F.struct(F.lit(i).alias("_q"), side.alias("_side"), F.when(side == 0, F.col("_v")).alias("_at")))
    bracketed = values.join(first.select(*keys, "_cuts"), same_group).select(*group, "_v", F.inline(F.array(*placed)))
    counted = bracketed.groupBy(*group, "_q", "_side", "_at").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_low"), F.max("_v").alias("_high"))
    # A needed position lies in the bracket, or is the one next to it.
    value = F.when(F.col("_side") < 0, F.col("_high")).otherwise(F.col("_low"))
    whole = Window.partitionBy(*group, "_q")
    ranked = counted.withColumns({
        "_end": F.sum("_n").over(whole.orderBy("_side", "_at").rowsBetween(Window.unboundedPreceding, 0)),
        "_exact": (F.sum("_n").over(whole) - 1) * F.get(F.array(*map(F.lit, map(float, quantiles.values()))), F.col("_q")),
    })
    at = lambda position: F.max(F.when((position < F.col("_end")) & (position >= F.col("_end") - F.col("_n")), value))
    found = ranked.groupBy(*group, "_q").agg(at(F.floor("_exact")).alias("_lo"), at(F.ceil("_exact")).alias("_hi"), F.max("_exact").alias("_exact"))
    between = F.col("_lo") + (F.col("_exact") - F.floor("_exact")) * (F.col("_hi") - F.col("_lo"))
    wide = found.groupBy(*keys).agg(*[F.max(F.when(F.col("_q") == i, between)).alias(name) for i, name in enumerate(quantiles)])
    return first.join(wide, same_group).select(*group, count_col, *also, *quantiles)
