"""Skew-tolerant deduplication, ranking and aggregation per group."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Salt buckets per group. Each is ranked separately before one task merges their top rows.
RANKING_SALT_BUCKETS = 4096

# A 32-bit value splits into a band (high bits) and an offset, each with at most 2**16 values.
_BAND_BITS = 16

# Upper bound on the number of tasks in a stage.
_MAX_TASKS = 2**24


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the smallest ``order`` values."""
    return _deduplicate_by_key(rows, key, order, F.min_by)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the largest ``order`` values."""
    return _deduplicate_by_key(rows, key, order, F.max_by)


def _deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Deduplicate with an aggregate, not a window, so a task shuffles at most one row per key."""
    value_cols = [name for name in rows.columns if name not in key]
    selected_row = agg_func(F.struct(*value_cols), F.struct(*order)).alias("_chosen")
    return (
        rows.groupBy(*key)
        .agg(selected_row)
        .select(*key, "_chosen.*")
        .select(*rows.columns)
    )


def top_rows(
    rows: DataFrame, order: Sequence[Column | str], limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows in ascending ``order``, ranked from 1 in ``rank_col``.

    Each task computes a local top N, and only those rows are merged.
    """
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(F.struct(*order), F.struct("*").alias("row")))
    )
    return (
        rows.orderBy(*order)
        .limit(limit)
        .select(F.posexplode(sorted_rows["row"]).alias("place", "row"))
        .select((F.col("place") + 1).alias(rank_col), "row.*")
    )


def top_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
    total: str | None = None,
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked from 1 in ``rank_col``.

    Rows are first ranked within salt buckets, so the final task for a group processes at most
    ``RANKING_SALT_BUCKETS * limit`` of its rows. If ``total`` is given, a column of that name
    holds the group's full row count, which costs an extra scan of ``rows``.
    """
    salted_window = Window.partitionBy(*group_cols, "_slice")
    group_window = Window.partitionBy(*group_cols)

    salted = rows.withColumn("_slice", F.spark_partition_id() % RANKING_SALT_BUCKETS)
    salted = salted.withColumn(
        "_place", F.row_number().over(salted_window.orderBy(*order))
    )
    candidates = salted.filter(F.col("_place") <= limit).drop("_slice", "_place")
    ranked = candidates.withColumn(
        rank_col, F.row_number().over(group_window.orderBy(*order))
    )
    ranked = ranked.filter(F.col(rank_col) <= limit)
    if not total:
        return ranked
    group_counts = rows.groupBy(F.struct(*group_cols).alias("_group")).agg(
        F.count("*").alias(total)
    )
    return ranked.join(group_counts, F.struct(*group_cols) == F.col("_group")).drop(
        "_group"
    )


def exact_median(
    rows: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute per-group ``row_count``, ``total`` and exact ``median`` of a 32-bit integer column.

    Builds a histogram of the values, then uses cumulative counts to locate the band containing
    each middle row and the value within that band. No window partition exceeds 2**16 rows,
    regardless of group size.
    """
    histogram = (
        rows.groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_band", F.shiftright(value_col, _BAND_BITS))
    )
    lower_rank = F.shiftright(F.col("row_count") + 1, 1)
    upper_rank = F.shiftright(F.col("row_count"), 1) + 1
    contains_median = (F.col("_end") >= lower_rank) & (
        F.col("_end") - F.col("_rows") < upper_rank
    )

    # Joining on a struct makes the comparison null-safe for the grouping columns.
    band_key = F.struct(*group_cols, "_band")
    group_window = Window.partitionBy(*group_cols)
    median_bands = (
        histogram.groupBy(*group_cols, "_band")
        .agg(
            F.sum("_rows").alias("_rows"),
            F.sum(F.col("_rows") * F.col(value_col)).alias("_sum"),
        )
        .withColumns(
            {
                "row_count": F.sum("_rows").over(group_window),
                "total": F.sum("_sum").over(group_window),
                "_end": F.sum("_rows").over(group_window.orderBy("_band")),
            }
        )
        .filter(contains_median)
        .withColumn("_before", F.col("_end") - F.col("_rows"))
        .select(band_key.alias("_key"), "row_count", "total", "_before")
    )
    band_window = Window.partitionBy(*group_cols, "_band").orderBy(value_col)
    return (
        histogram.join(median_bands, band_key == F.col("_key"))
        .withColumn("_end", F.col("_before") + F.sum("_rows").over(band_window))
        .filter(contains_median)
        .groupBy(*group_cols, "row_count", "total")
        .agg(F.avg(value_col).alias("median"))
    )


def next_row_id(existing: DataFrame) -> Column:
    """Generate unique ids above every ``row_id`` in ``existing``. Gaps avoid task coordination.

    Use this in the last step before a write, where a retried task can only renumber its own rows.
    """
    max_row_id = existing.agg(F.coalesce(F.max("row_id"), F.lit(0))).scalar()
    # Interleave ids across partitions, so they grow with row count and not by 2**33 per partition.
    row_offset = F.monotonically_increasing_id() % 2**33
    return max_row_id + 1 + row_offset * _MAX_TASKS + F.spark_partition_id()
