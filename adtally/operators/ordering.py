"""Order-based audits (late rows, missing ranges) that scale with the length of a sequence.

A running maximum or a "next value" over a whole topic partition or a whole log would put that
entire sequence into one task. Instead the sequence is cut into fixed-size ranges of its order
column: each range is handled by its own window (bounded by the range size), and only one
summary row per range is ordered along the sequence to carry values across range borders.
Both steps are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGE = 1 << 20


def with_previous_max(
    df: DataFrame,
    order_col: str,
    ts_col: str,
    by: Sequence[str] = (),
    range_size: int = DEFAULT_RANGE,
) -> DataFrame:
    """Add ``_prev_max``: the largest ``ts_col`` of any row with a lower ``order_col`` in the same
    ``by`` group, null for the first."""
    by = list(by)
    rng = F.floor(F.col(order_col) / range_size).alias("_range")
    ranged = df.withColumn("_range", rng)
    inside = Window.partitionBy(*by, "_range").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranged = ranged.withColumn("_prev_in_range", F.max(ts_col).over(inside))
    summary = ranged.groupBy(*by, "_range").agg(F.max(ts_col).alias("_range_max"))
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*by, "_range", F.max("_range_max").over(before).alias("_carry"))
    joined = ranged.join(carry, [*by, "_range"])
    prev = F.greatest(F.col("_prev_in_range"), F.col("_carry"))
    return joined.withColumn("_prev_max", prev).drop("_range", "_prev_in_range", "_carry")


def late_rows(
    df: DataFrame,
    order_col: str,
    ts_col: str,
    by: Sequence[str] = (),
    range_size: int = DEFAULT_RANGE,
) -> DataFrame:
    """Rows whose ``ts_col`` is earlier than the largest ``ts_col`` of any row with a lower
    ``order_col`` in the same ``by`` group; adds ``_prev_max`` and ``_lateness_us``."""
    lateness = F.unix_micros("_prev_max") - F.unix_micros(ts_col)
    out = with_previous_max(df, order_col, ts_col, by, range_size).withColumn("_lateness_us", lateness)
    return out.where(F.col("_lateness_us") > 0)


def sequence_gaps(
    df: DataFrame, order_col: str, by: Sequence[str] = (), range_size: int = DEFAULT_RANGE
) -> DataFrame:
    """For distinct values of ``order_col`` per ``by`` group: each pair of neighbours a < b with
    b > a + 1 gives one row (by..., gap_start = a + 1, gap_end = b - 1, missing = b - a - 1)."""
    by = list(by)
    values = df.select(*by, order_col).distinct().withColumn(
        "_range", F.floor(F.col(order_col) / range_size)
    )
    inside = Window.partitionBy(*by, "_range").orderBy(order_col)
    within = values.select(
        *by, F.col(order_col).alias("_a"), F.lead(order_col).over(inside).alias("_b")
    )
    summary = values.groupBy(*by, "_range").agg(
        F.min(order_col).alias("_lo"), F.max(order_col).alias("_hi")
    )
    across_w = Window.partitionBy(*by).orderBy("_range")
    across = summary.select(
        *by, F.col("_hi").alias("_a"), F.lead("_lo").over(across_w).alias("_b")
    )
    pairs = within.unionByName(across).where(
        F.col("_b").isNotNull() & (F.col("_b") > F.col("_a") + 1)
    )
    return pairs.select(
        *by,
        (F.col("_a") + 1).alias("gap_start"),
        (F.col("_b") - 1).alias("gap_end"),
        (F.col("_b") - F.col("_a") - 1).alias("missing"),
    )
