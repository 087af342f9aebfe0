"""Exact order statistics per group without gathering a group in one task.

A quantile sketch (``percentile_approx``) on a fixed grid brackets the
wanted rank; only rows inside the bracket are ranked exactly, so a large
group never sorts in one task. Should a bracket miss (which the sketch's
rank-error bound rules out), those groups fall back to an exact window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlelake.session import shared_dir

GRID = 1000


def kth_smallest(values: DataFrame, keys: list[str], value: str, ranks: DataFrame,
                 accuracy: int = 10000) -> DataFrame:
    """Per group of ``ranks`` (columns keys + ``rank``, 1-based), the
    rank-th smallest non-null ``value``; null when the group has fewer
    values. Returns keys + ``kth``."""
    vals = values.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    grid = [i / GRID for i in range(GRID + 1)]
    sketch = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", F.array(*[F.lit(g) for g in grid]), accuracy).alias("_g"))
    p = F.col("rank") / F.col("_n")
    lo_i = F.greatest(F.floor(p * GRID) - 3, F.lit(0)).cast("int")
    hi_i = F.least(F.ceil(p * GRID) + 3, F.lit(GRID)).cast("int")
    plan = ranks.join(sketch, keys, "left").select(
        *keys, "rank", F.coalesce("_n", F.lit(0)).alias("_n"),
        F.when(lo_i == 0, F.lit(None)).otherwise(F.get("_g", lo_i)).alias("_lo"),
        F.when(hi_i == GRID, F.lit(None)).otherwise(F.get("_g", hi_i)).alias("_hi"))
    # Unbounded bracket ends are null: below the lowest or above the highest.
    above_lo = F.col("_lo").isNull() | (F.col("_v") >= F.col("_lo"))
    below_hi = F.col("_hi").isNull() | (F.col("_v") <= F.col("_hi"))
    tagged = vals.join(plan.where((F.col("rank") >= 1) & (F.col("rank") <= F.col("_n"))), keys)
    counts = tagged.groupBy(*keys).agg(
        F.count_if(~above_lo).alias("_below"),
        F.count_if(above_lo & below_hi).alias("_inside"))
    checked = plan.join(counts, keys, "left")
    inside_ok = (F.col("_below") < F.col("rank")) & (F.col("rank") <= F.col("_below") + F.col("_inside"))
    candidates = tagged.where(above_lo & below_hi).join(
        checked.where(inside_ok).select(*keys, "_below"), keys)
    w = Window.partitionBy(*keys).orderBy("_v")
    picked = candidates.withColumn("_k", F.row_number().over(w) + F.col("_below")) \
        .where(F.col("_k") == F.col("rank")).select(*keys, F.col("_v").alias("kth"))
    missed = checked.where(~F.coalesce(inside_ok, F.lit(False)) & (F.col("rank") >= 1)
                           & (F.col("rank") <= F.col("_n"))).select(*keys, "rank")
    full = vals.join(missed, keys) \
        .withColumn("_k", F.row_number().over(Window.partitionBy(*keys).orderBy("_v"))) \
        .where(F.col("_k") == F.col("rank")).select(*keys, F.col("_v").alias("kth"))
    found = picked.unionByName(full)
    return ranks.select(*keys).join(found, keys, "left")


def rank_within(df: DataFrame, keys: list[str], order: list, name: str = "rank") -> DataFrame:
    """``df`` with ``name`` = 1-based position of each row inside its
    ``keys`` group under ``order`` (which must be a total order within a
    group, e.g. end with a unique id), like ``row_number()`` over a window.
    Null keys form a group of their own, as in a window.

    A window would sort a whole group in one task. Here the rows are
    range-partitioned on (keys, order), so a large group spans several
    balanced tasks; each task numbers its slice of a group, and a small
    table of slice sizes per (task, group) gives each slice its offset.
    The slice of each row is written once to the shared checkpoint folder,
    so both reads see the same assignment even if tasks are rerun.
    """
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(*[F.col(k) for k in keys], *order) \
        .withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True)
    local = ranged.withColumn("_local", F.row_number().over(
        Window.partitionBy("_slice", *keys).orderBy(*order)))
    sizes = ranged.groupBy("_slice", *keys).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col("_slice").alias("_o_slice"), *[F.col(k).alias(f"_o_{k}") for k in keys],
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    same = [local["_slice"] == offsets["_o_slice"]] + [local[k].eqNullSafe(offsets[f"_o_{k}"]) for k in keys]
    out = local.join(offsets, same).drop("_o_slice", *[f"_o_{k}" for k in keys])
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int")) \
        .drop("_slice", "_local", "_offset")
