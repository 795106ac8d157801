"""Running totals and positions over a total order, without a single-partition window.

A window with no ``partitionBy`` moves every row to one task, and a window partitioned by a few
coarse keys (say, the seven columns of a feature table) moves a whole column's values into one
task. These operators instead:

1. range-partition the rows on (segment keys, order keys) and sort each slice, then write the
   result to the checkpoint folder, which fixes the slice boundaries and cuts the lineage;
2. compute one small summary row per slice (its first and last segment key and the aggregate of
   its last segment) and combine the summaries on the driver - one row per slice, a bounded size;
3. finish each slice independently, seeding its first segment with the carry from earlier slices.

Work and memory per task stay proportional to one slice, however large a segment grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.session import require_checkpoint_dir

SLICE, PLACE = "_slice", "_place"
# Target input bytes per slice (from Catalyst's size estimate, before any action runs).
BYTES_PER_SLICE = 1024 * 1024

def range_slices(df: DataFrame, keys: list, num_slices: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted on ``keys``, with columns ``_slice`` and ``_place`` (grows with the order), checkpointed.

    ``keys`` are column names or sort expressions (``F.desc(...)``, ``asc_nulls_first``...). By
    default the slice count follows the estimated input size (``BYTES_PER_SLICE`` each), at most
    ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    if num_slices is None:
        configured = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
        try:
            estimate = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        except Exception:
            estimate = configured * BYTES_PER_SLICE
        num_slices = max(1, min(configured, -(-estimate // BYTES_PER_SLICE)))
    ranged = df.repartitionByRange(num_slices, *keys).sortWithinPartitions(*keys)
    ranged = ranged.withColumn(SLICE, F.spark_partition_id()).withColumn(PLACE, F.monotonically_increasing_id())
    require_checkpoint_dir(spark)
    return ranged.checkpoint(eager=True)


_IDENTITY = {"sum": 0.0, "min": float("inf"), "max": float("-inf")}
_AGGREGATE = {"sum": F.sum, "min": F.min, "max": F.max}
_COMBINE = {"sum": lambda a, b: a + b, "min": min, "max": max}


def segmented_scan(ranged: DataFrame, segment_cols: list[str], value_cols: list[str], how: str = "sum",
                   prefix: str = "running_", inclusive: bool = True) -> DataFrame:
    """Adds ``<prefix><c>``: the running ``how`` of each value column within its segment.

    ``ranged`` must come from :func:`range_slices` with keys starting with ``segment_cols``.
    ``how`` is ``sum``, ``min`` or ``max``. With ``inclusive=False`` a row gets the aggregate of the
    rows before it in its segment (0, +inf or -inf for the first). Value columns must not be null.
    """
    specs = [(c, how, inclusive, f"{prefix}{c}") for c in value_cols]
    return running_aggregates(ranged, segment_cols, specs)


def running_aggregates(ranged: DataFrame, segment_cols: list[str],
                       specs: list[tuple[str, str, bool, str]]) -> DataFrame:
    """Adds one running aggregate per spec ``(column, how, inclusive, output_name)``.

    See :func:`segmented_scan`; all specs share one summary pass and one finishing pass, and rows never leave the JVM.
    """
    spark, segment = ranged.sparkSession, F.struct(*(segment_cols or [F.lit(0).alias("_all")]))
    placed = ranged.withColumn("_segment", segment)
    totals = [_AGGREGATE[how](F.col(c).cast("double")).alias(f"_agg{i}") for i, (c, how, _, _) in enumerate(specs)]
    segments = placed.groupBy(SLICE, "_segment").agg(F.min(PLACE).alias("_start"), *totals)
    last = F.struct("_segment", *(f"_agg{i}" for i in range(len(specs))))
    rows = segments.groupBy(SLICE).agg(F.min("_start").alias("_start"), F.min_by("_segment", "_start").alias("_first"),
                                       F.max_by(last, "_start").alias("_last"), F.count(F.lit(1)).alias("_n")).collect()

    # Carry into each slice's first segment: the combined tail of earlier slices in that segment.
    carries, run_key, run_agg = [], None, None
    for r in sorted(rows, key=lambda r: r[SLICE]):
        first, (key, *aggs) = repr(r["_first"]), r["_last"]
        goes_on = first == run_key
        if goes_on:
            carries.append((r["_start"], *run_agg))
        if goes_on and r["_n"] == 1:
            aggs = [_COMBINE[how](a, b) for (_, how, _, _), a, b in zip(specs, run_agg, aggs)]
        run_key, run_agg = repr(key), aggs
    schema = ", ".join(["_begin long", *(f"_carry{i} double" for i in range(len(specs)))])
    carried = F.broadcast(spark.createDataFrame(carries, schema))  # at most one row per slice

    own = Window.partitionBy(SLICE, "_segment").orderBy(PLACE)
    running = placed.withColumn("_begin", F.first(PLACE).over(own))
    for i, (c, how, inclusive, _) in enumerate(specs):
        frame = own.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
        running = running.withColumn(f"_agg{i}", _AGGREGATE[how](F.col(c).cast("double")).over(frame))
    both = {"sum": lambda a, b: a + b, "min": F.least, "max": F.greatest}
    value = lambda i, how: both[how](*(F.coalesce(f"_{part}{i}", F.lit(_IDENTITY[how])) for part in ("carry", "agg")))
    return running.join(carried, "_begin", "left").select(
        *ranged.columns, *(value(i, how).alias(name) for i, (_, how, _, name) in enumerate(specs)))


def with_position(df: DataFrame, order: list, name: str = "pos", num_slices: int | None = None) -> DataFrame:
    """Numbers rows 1, 2, ... in the total order ``order`` (ties in arbitrary but fixed order).

    A row's position is its place in its slice plus the sizes of the slices before it, so rows never leave the JVM.
    Tied rows are told apart by a row id, so even a large group of identical rows is spread over
    several slices instead of landing in one.
    """
    tagged = df.withColumn("_tie", F.monotonically_increasing_id())
    ranged = range_slices(tagged, [*order, F.col("_tie")], num_slices)
    # The stored place counts a slice's rows from 0 in its lower 33 bits.
    placed = ranged.withColumn(PLACE, F.col(PLACE).bitwiseAND(F.lit((1 << 33) - 1)))
    sizes = ranged.groupBy(SLICE).agg(F.count(F.lit(1)).alias("_n"))  # one row per slice
    before = F.coalesce(F.sum("_n").over(Window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = F.broadcast(sizes.select(SLICE, before.alias("_before")))
    return placed.join(starts, SLICE).select((F.col("_before") + F.col(PLACE) + 1).alias(name), *df.columns)
