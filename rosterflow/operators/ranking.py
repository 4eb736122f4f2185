"""Running sums and minimums within a group that stay parallel on hot groups.

A plain ``Window.partitionBy(group).orderBy(...)`` puts every row of a group in
one task.  One roster sheet can hold a tenth of all rows, so the ordered
running aggregates used for slot allocation and name matching are split
into ranges of a numeric ordering column ("buckets"):

1. the running aggregate is computed inside each (group, bucket);
2. each (group, bucket) is summarised to one row, and the aggregate over all
   earlier buckets of the group is taken over that small table;
3. the two are combined.  Both sum and min are associative, so the result
   equals the one-window answer, whatever the bucket width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of a bucket in units of the bucketing column.  Store orders and
# sheet positions are dense integers, so a bucket holds at most about this
# many rows of one group.
DEFAULT_BUCKET_WIDTH = 1 << 20


def prefix_aggregate(df: DataFrame, group: list[str], bucket_on: str, order: list[Column | str],
                     value: str, out: str, how: str = "sum",
                     bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``out``: the sum or min of ``value`` over the rows of the group
    ordered before or at this row.

    ``bucket_on`` is a numeric column that never decreases along ``order``
    (usually its first component); it decides the buckets.
    """
    if how not in ("sum", "min"):
        raise ValueError("how must be 'sum' or 'min'")
    agg = F.sum if how == "sum" else F.min
    bucket = "_pa_bucket"
    with_bucket = df.withColumn(bucket, F.floor(F.col(bucket_on) / F.lit(bucket_width)).cast("long"))
    inner = (Window.partitionBy(*group, bucket).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = with_bucket.withColumn("_pa_local", agg(F.col(value)).over(inner))

    totals = with_bucket.groupBy(*group, bucket).agg(agg(F.col(value)).alias("_pa_total"))
    earlier = (Window.partitionBy(*group).orderBy(bucket)
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*group, bucket, agg(F.col("_pa_total")).over(earlier).alias("_pa_before"))

    joined = local.join(offsets, [*group, bucket], "left")
    if how == "sum":
        combined = F.coalesce(F.col("_pa_before"), F.lit(0)) + F.coalesce(F.col("_pa_local"), F.lit(0))
    else:
        combined = F.least(F.col("_pa_before"), F.col("_pa_local"))
    return joined.withColumn(out, combined).drop(bucket, "_pa_local", "_pa_before")


def rank_within(df: DataFrame, group: list[str], order_col: str, out: str,
                bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """1-based position of each row in its group by a unique numeric ``order_col``."""
    ones = df.withColumn("_rk_one", F.lit(1).cast("long"))
    ranked = prefix_aggregate(ones, group, order_col, [F.col(order_col)], "_rk_one", out,
                              "sum", bucket_width)
    return ranked.drop("_rk_one")
