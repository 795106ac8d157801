"""Feature-table preparation: casting, completeness, category profiles and caps, correlation and
equal-frequency discretisation.

A feature table's text columns are categorical and every other column is numeric. Each operator
makes one pass (or a fixed, small number of passes) over the table regardless of its width, and
nothing proportional to the row count reaches the driver.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.operators.scan import range_slices, running_aggregates

MAX_BINS_LIMIT = 100_000
DEFAULT_CATEGORY_LIMIT = 10_000
# Seed of the sample the split points are fitted on.
SPLIT_SAMPLE_SEED = 888


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def cast_features(df: DataFrame) -> DataFrame:
    """Every non-text column cast to double (null stays null, NaN stays NaN); order kept."""
    texts = set(text_columns(df))
    return df.select(*[F.col(c) if c in texts else F.col(c).cast("double").alias(c) for c in df.columns])


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with no null in any column and no NaN in any floating column."""
    return df.na.drop(how="any")


def category_values(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """(column_name, value): distinct non-null values of each text column, in one pass."""
    cols = cols or text_columns(df)
    long = df.select(*cols).unpivot([], cols, "column_name", "value")
    return long.filter(F.col("value").isNotNull()).distinct()


def profile_categories(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """(column_name, value, n_distinct) for every distinct non-null value of each text column."""
    values = category_values(df, cols)
    counts = values.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    # One row per column: a bounded broadcast.
    return values.join(F.broadcast(counts), "column_name")


def category_counts(df: DataFrame, cols: list[str] | None = None) -> dict[str, int]:
    """Exact number of distinct non-null values of each text column."""
    cols = cols or text_columns(df)
    if not cols:
        return {}
    row = df.agg(*[F.countDistinct(c).alias(c) for c in cols]).first()
    return {c: int(row[c]) for c in cols}


def capped(c: str, limit: int = DEFAULT_CATEGORY_LIMIT):
    """``abs(hash(v) % limit)`` as text: Spark's Murmur3 hash, seed 42; null maps to ``42``."""
    return F.abs(F.hash(F.col(c)) % F.lit(limit)).cast("string")


def cap_categories(df: DataFrame, limit: int = DEFAULT_CATEGORY_LIMIT, cols: list[str] | None = None,
                   counts: dict[str, int] | None = None) -> tuple[DataFrame, list[str]]:
    """Text columns with more than ``limit`` distinct values replaced by hashed bucket text.

    Returns the table (same columns and order) and the names of the capped columns.
    """
    cols = cols or text_columns(df)
    counts = counts if counts is not None else category_counts(df, cols)
    over = [c for c in cols if counts[c] > limit]
    out = df.select(*[capped(c, limit).alias(c) if c in over else F.col(c) for c in df.columns])
    return out, over


def correlation_matrix(df: DataFrame, cols: list[str], name: str = "feature") -> DataFrame:
    """Pearson correlation of every ordered column pair as a labelled square table.

    Each pair uses the rows where both values are present and not NaN; fewer than two such rows
    or a constant column gives null; defined diagonal cells are exactly 1. All pairs come from a
    single aggregation pass and are reshaped on the executors.
    """
    def ok(c):
        return F.col(c).isNotNull() & ~F.isnan(F.col(c))

    aggs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            both = ok(a) & ok(b)
            xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
            if i == j:
                cell = F.when(F.stddev_samp(xa) > 0, F.lit(1.0))
            else:
                cell = F.try_divide(F.covar_samp(xa, xb), F.stddev_samp(xa) * F.stddev_samp(xb))
            aggs.append(cell.alias(f"_c{i}_{j}"))
    one = df.agg(*aggs)
    rows = []
    for i, a in enumerate(cols):
        cells = [F.col(f"_c{min(i, j)}_{max(i, j)}").cast("double").alias(b) for j, b in enumerate(cols)]
        rows.append(F.struct(F.lit(a).alias(name), *cells))
    return one.select(F.inline(F.array(*rows)))


def value_histogram(df: DataFrame, cols: list[str], fraction: float = 1.0, seed: int = SPLIT_SAMPLE_SEED) -> DataFrame:
    """(column_name, value, cnt): counts of each distinct non-null, non-NaN value per column."""
    base = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    if fraction < 1.0:
        base = base.sample(withReplacement=False, fraction=fraction, seed=seed)
    long = base.unpivot([], cols, "column_name", "value")
    long = long.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("double").alias("cnt"))


def fit_splits(df: DataFrame, cols: list[str], max_bins: int, fraction: float = 1.0,
               seed: int = SPLIT_SAMPLE_SEED) -> tuple[DataFrame, list[str]]:
    """Equal-frequency split points of each numeric column, and the columns left unbinned.

    Over the sorted distinct values v[0..d-1] with cumulative counts C and n values: when
    d <= B the points are the values themselves (and the column is left unbinned). Otherwise,
    with stride = n / (B + 1) and target starting at one stride, walking i = 1 .. d-1, the midpoint
    (v[i-1] + v[i]) / 2 is emitted when C[i-1] is strictly closer to the target than C[i], and the
    target then advances by one stride.

    The walk has a closed form: let q[i] = floor(((C[i-1] + C[i]) * (B + 1) - 1) / (2n)) and
    M[i] = i + min(0, min over 1 <= j <= i of (q[j] - j)); a midpoint is emitted exactly where M
    grows, i.e. where q[i] - i is not a new record low below 0. Both running quantities come from
    distributed ordered scans, so no task ever holds a whole column's values.

    Returns ((column_name, idx, threshold), unbinned column names).
    """
    hist = value_histogram(df, cols, fraction, seed)
    b1 = max_bins + 1
    totals = {r["column_name"]: (int(r["n"]), int(r["d"])) for r in hist.groupBy("column_name").agg(
        F.sum("cnt").alias("n"), F.count(F.lit(1)).alias("d")).collect()}
    unbinned = [c for c in cols if totals.get(c, (0, 0))[1] <= max_bins]
    n_map = F.create_map(*[x for c, (n, _) in totals.items() for x in (F.lit(c), F.lit(float(n)))]) \
        if totals else F.create_map().cast("map<string,double>")

    ranged = range_slices(hist.withColumn("_one", F.lit(1.0)), ["column_name", "value"])
    first = running_aggregates(ranged, ["column_name"], [
        ("cnt", "sum", True, "c_cur"), ("_one", "sum", True, "i1"), ("value", "max", False, "v_prev")])
    # Exact integer arithmetic: q = ((C[i-1] + C[i]) * (B + 1) - 1) div (2n).
    first = first.withColumn("_pair", ((F.col("c_cur") * 2 - F.col("cnt")).cast("bigint") * F.lit(b1) - 1)) \
        .withColumn("_den", (F.element_at(n_map, F.col("column_name")) * 2).cast("bigint"))
    q = F.expr("_pair div _den")
    i = (F.col("i1") - 1).cast("bigint")
    z = F.when(i >= 1, q - i).otherwise(F.lit(1 << 62))
    second = running_aggregates(first.withColumn("z", z.cast("double")), ["column_name"],
                                [("z", "min", False, "z_prev_min")])
    emitted = second.filter((F.col("i1") >= 2) & (F.col("z") >= F.least(F.lit(0.0), F.col("z_prev_min"))))
    midpoints = emitted.select("column_name", ((F.col("v_prev") + F.col("value")) / 2).alias("threshold"))
    midpoints = midpoints.filter(~F.col("column_name").isin(unbinned)) if unbinned else midpoints
    values = hist.filter(F.col("column_name").isin(unbinned)).select("column_name", F.col("value").alias("threshold"))
    points = midpoints.unionByName(values)
    # At most about B + 1 rows per column reach this window.
    w = Window.partitionBy("column_name").orderBy("threshold")
    splits = points.withColumn("idx", (F.row_number().over(w) - 1).cast("int")).select(
        "column_name", "idx", "threshold")
    return splits, unbinned


def apply_splits(df: DataFrame, splits: DataFrame, unbinned: list[str]) -> DataFrame:
    """Replaces each binned numeric value by the smallest split point strictly above it, or the last.

    Columns in ``unbinned`` and columns without split points keep their values (as double); null
    and NaN stay. The split points (at most ``B + 1`` per column, B <= 100,000) become a
    ``Bucketizer`` for the binary search and a broadcast (index, point) table per column for the
    lookup, so no per-row Python and no large literal enters the plan.
    """
    spark = df.sparkSession
    points: dict[str, list[float]] = {}
    for r in splits.orderBy("column_name", "idx").collect():
        points.setdefault(r["column_name"], []).append(float(r["threshold"]))
    binned = [c for c in df.columns if c in points and c not in set(unbinned)]
    if not binned:
        return df
    tmp = {c: f"_b_{k}" for k, c in enumerate(binned)}
    bucketizer = Bucketizer(
        splitsArray=[[float("-inf"), *points[c], float("inf")] for c in binned],
        inputCols=binned, outputCols=[tmp[c] for c in binned], handleInvalid="keep")
    out = bucketizer.transform(df.select(*[F.col(c).cast("double").alias(c) if c in tmp else F.col(c)
                                           for c in df.columns]))
    for k, c in enumerate(binned):
        t = points[c]
        lookup = spark.createDataFrame([(i, x) for i, x in enumerate(t)], f"_i_{k} int, _t_{k} double")
        idx = F.least(F.col(tmp[c]).cast("int"), F.lit(len(t) - 1))
        out = out.join(F.broadcast(lookup), idx == F.col(f"_i_{k}"), "left")
        out = out.withColumn(c, F.when(F.col(c).isNull() | F.isnan(F.col(c)), F.col(c)).otherwise(F.col(f"_t_{k}")))
    return out.select(*df.columns)


def mutual_information(df: DataFrame, cols: list[str], label: str) -> DataFrame:
    """(column_name, n, mutual_information, rank): how much each column tells about ``label``, in nats.

    Each column is taken over the rows where it and the label are neither null nor NaN; n is their number. All columns
    are counted in one pass, by (column, value, label). The rest works on these counts, whose number is that of
    the distinct values, so columns should be discretised first.
    """
    def text(c):
        value = F.col(c)
        if not isinstance(df.schema[c].dataType, T.StringType):
            value = F.nanvl(value.cast("double") + 0.0, F.lit(None))  # -0.0 and 0.0 are one value
        return value.cast("string").alias(c)

    long = df.select(*(text(c) for c in cols), text(label).alias("_label")).unpivot(["_label"], cols, "column_name", "_value")
    counts = long.filter(F.col("_value").isNotNull() & F.col("_label").isNotNull()).groupBy(
        "column_name", "_value", "_label").agg(F.count(F.lit(1)).alias("_n"))
    total = lambda *keys: F.sum("_n").over(Window.partitionBy("column_name", *keys))
    shared = counts.select("column_name", "_n", total("_value").alias("_x"), total("_label").alias("_y"), total().alias("_all"))
    part = F.col("_n") / F.col("_all") * F.log(F.col("_n") * F.col("_all") / (F.col("_x") * F.col("_y")))
    found = shared.groupBy("column_name").agg(F.max("_all").alias("n"), F.sum(part).alias("_sum"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    scored = names.join(found, "column_name", "left").select(
        "column_name", F.coalesce("n", F.lit(0)).alias("n"),
        F.round(F.greatest(F.coalesce("_sum", F.lit(0.0)), F.lit(0.0)), 9).alias("mutual_information"))
    place = F.row_number().over(Window.orderBy(F.desc("mutual_information"), "column_name"))  # a row for each column
    return scored.withColumn("rank", place)


def discretize(df: DataFrame, max_bins: int = 32, limit: int = DEFAULT_CATEGORY_LIMIT, fraction: float = 1.0,
               seed: int = SPLIT_SAMPLE_SEED) -> tuple[DataFrame, DataFrame]:
    """Caps text columns, casts the rest to double and bins them by equal-frequency split points.

    Fails when ``max_bins`` exceeds 100,000 or is below the largest text-column cardinality after
    capping. Split points are fitted on all rows unless a smaller ``fraction`` is asked for. Returns the
    discretised table (input column order) and the text columns' distinct values, as produced by
    :func:`profile_categories` on the capped table.
    """
    if max_bins > MAX_BINS_LIMIT:
        raise ValueError(f"max_bins {max_bins} is above the limit of {MAX_BINS_LIMIT}")
    texts = text_columns(df)
    capped_df, over = cap_categories(df, limit, texts)
    remaining = category_counts(capped_df, texts) if over else category_counts(df, texts)
    largest = max(remaining.values(), default=0)
    if max_bins < largest:
        raise ValueError(f"max_bins {max_bins} is below the largest text cardinality {largest}")
    table = cast_features(capped_df)
    numeric = [c for c in table.columns if c not in set(texts)]
    splits, unbinned = fit_splits(table, numeric, max_bins, fraction, seed)
    return apply_splits(table, splits, unbinned), profile_categories(capped_df, texts)
