"""Jobs over the loan applications feature table (``applicants``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators import classify, features, mining
from reelflow.operators.relational import derive_columns as derive
from reelflow.operators.sampling import split_by_key_hash
from reelflow.plans.tables import table
from reelflow.session import work_path

NUMERIC = ["age", "work", "house", "credit", "income", "debt_ratio", "label"]
TEXT = ["app_id", "city", "channel"]
CATEGORICAL = ["age", "work", "house", "credit", "label"]
# Default weights of the linear margin, in column order: age, work, house, credit, income, debt_ratio.
DEFAULT_WEIGHTS = {"age": 0.5, "work": 0.8, "house": 1.6, "credit": 0.7, "income": 0.00002, "debt_ratio": -1.5}


def applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "applicants")


def cast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.cast_features(applicants(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.drop_incomplete(applicants(spark, data_dir))


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """(app_id, debt_ratio, high_debt): 1 when debt_ratio > 0.5 (NaN counts as above), else 0."""
    out = derive(applicants(spark, data_dir), {"high_debt": "CASE WHEN debt_ratio > 0.5 THEN 1 ELSE 0 END"})
    return out.select("app_id", "debt_ratio", F.col("high_debt").cast("int"))


def profile_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.profile_categories(applicants(spark, data_dir), TEXT)


def cap_categories(spark: SparkSession, data_dir: str, limit: int = features.DEFAULT_CATEGORY_LIMIT) -> DataFrame:
    """(app_id, app_id_capped, city, channel) with high-cardinality text columns hashed into buckets."""
    df = applicants(spark, data_dir).select(*TEXT, F.col("app_id").alias("_orig"))
    out, _ = features.cap_categories(df, limit, TEXT)
    return out.select(F.col("_orig").alias("app_id"), F.col("app_id").alias("app_id_capped"), "city", "channel")


def correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.correlation_matrix(applicants(spark, data_dir), NUMERIC)


def find_splits(spark: SparkSession, data_dir: str, max_bins: int = 32, fraction: float = 1.0) -> DataFrame:
    """(column_name, idx, threshold): equal-frequency split points of each numeric column."""
    splits, _ = features.fit_splits(applicants(spark, data_dir), NUMERIC, max_bins, fraction)
    return splits


def apply_splits(spark: SparkSession, data_dir: str, max_bins: int = 32, fraction: float = 1.0) -> DataFrame:
    """(app_id, numeric columns as double) with each binned value replaced by its upper split point."""
    df = features.cast_features(applicants(spark, data_dir).select("app_id", *NUMERIC))
    splits, unbinned = features.fit_splits(df, NUMERIC, max_bins, fraction)
    return features.apply_splits(df, splits, unbinned)


def discretize_job(spark: SparkSession, data_dir: str, max_bins: int = 10_000, report_dir: str | None = None) -> DataFrame:
    """The whole table discretised; the text columns' distinct values are written to ``report_dir``."""
    out, categories = features.discretize(applicants(spark, data_dir), max_bins)
    categories.write.mode("overwrite").parquet(report_dir or work_path(spark, "category_values"))
    return out


def feature_relevance_job(spark: SparkSession, data_dir: str, max_bins: int = 32) -> DataFrame:
    """(column_name, n, mutual_information, rank): which features tell most about repayment, after discretising them."""
    df = applicants(spark, data_dir)
    numeric = [c for c in NUMERIC if c != "label"]
    present = {c: F.col(c).isNotNull() for c in ("city", "channel")}
    capped, _ = features.cap_categories(df.select(*numeric, "label", "city", "channel", *(
        there.alias(f"has_{c}") for c, there in present.items())), cols=list(present))
    known = capped.withColumns({c: F.when(F.col(f"has_{c}"), F.col(c)) for c in present})  # capping gives null a value too
    splits, unbinned = features.fit_splits(known, numeric, max_bins)
    return features.mutual_information(features.apply_splits(known, splits, unbinned), [*numeric, *present], "label")


def applicant_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(app_id, items): one ``column:value`` item per categorical field."""
    return mining.table_to_transactions(applicants(spark, data_dir), CATEGORICAL, ["app_id"])


def _loan_model(spark: SparkSession, data_dir: str, support: float, confidence: float):
    tx = mining.table_to_transactions(applicants(spark, data_dir), CATEGORICAL)
    return mining.fit_fpgrowth(tx, support, confidence)


def loan_itemsets_job(spark: SparkSession, data_dir: str, support: float = 0.2, confidence: float = 0.7,
                      rules_dir: str | None = None) -> DataFrame:
    """Frequent ``column:value`` itemsets; the association rules are written to ``rules_dir``."""
    model = _loan_model(spark, data_dir, support, confidence)
    mining.association_rules(model).write.mode("overwrite").parquet(rules_dir or work_path(spark, "loan_rules"))
    return mining.frequent_itemsets(model)


def loan_rules(spark: SparkSession, data_dir: str, support: float = 0.2, confidence: float = 0.7) -> DataFrame:
    return mining.association_rules(_loan_model(spark, data_dir, support, confidence))


def applicant_split(spark: SparkSession, data_dir: str, seed: int = 11) -> DataFrame:
    """(app_id, part): a seeded 60/40 train/test assignment by hash of the unique app_id."""
    return split_by_key_hash(applicants(spark, data_dir).select("app_id"), ["app_id"], (0.6, 0.4), seed)


def score_margins(spark: SparkSession, data_dir: str, weights: dict[str, float] | None = None) -> DataFrame:
    return classify.linear_margins(applicants(spark, data_dir), weights or DEFAULT_WEIGHTS, ["app_id"])


def applicant_scoring_job(spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 11) -> DataFrame:
    """(app_id, fold, score): every application's chance of repayment label 1, by a model that never saw it."""
    df = applicants(spark, data_dir).withColumn("channel", F.lower(F.trim("channel")))
    return classify.cross_fitted_scores(df, "app_id", "label", ["income", "debt_ratio"],
                                        ["age", "work", "house", "credit", "channel"], folds, seed)


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.area_under_roc(score_margins(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Expected results as SQL (DuckDB dialect), compared with the jobs by the tests.

CAST_FEATURES_SQL = """SELECT app_id, CAST(age AS DOUBLE) AS age, CAST(work AS DOUBLE) AS work,
       CAST(house AS DOUBLE) AS house, CAST(credit AS DOUBLE) AS credit, income, debt_ratio, city, channel,
       CAST(label AS DOUBLE) AS label FROM applicants"""

DROP_INCOMPLETE_SQL = """SELECT * FROM applicants WHERE app_id IS NOT NULL AND age IS NOT NULL AND work IS NOT NULL
  AND house IS NOT NULL AND credit IS NOT NULL AND income IS NOT NULL AND NOT isnan(income)
  AND debt_ratio IS NOT NULL AND NOT isnan(debt_ratio) AND city IS NOT NULL AND channel IS NOT NULL
  AND label IS NOT NULL"""

DERIVE_COLUMNS_SQL = """SELECT app_id, debt_ratio, CAST(CASE WHEN debt_ratio > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS high_debt
FROM applicants"""

PROFILE_CATEGORIES_SQL = """WITH v AS (
  SELECT DISTINCT 'app_id' AS column_name, app_id AS value FROM applicants WHERE app_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'city', city FROM applicants WHERE city IS NOT NULL
  UNION ALL SELECT DISTINCT 'channel', channel FROM applicants WHERE channel IS NOT NULL)
SELECT column_name, value, count(*) OVER (PARTITION BY column_name) AS n_distinct FROM v"""


def _correlation_sql() -> str:
    def ok(c):
        return f"{c} IS NOT NULL AND NOT isnan({c})"
    rows = []
    for a in NUMERIC:
        cells = []
        for b in NUMERIC:
            f = f"FILTER (WHERE {ok(a)} AND {ok(b)})"
            if a == b:
                cells.append(f"CASE WHEN stddev_samp({a}) {f} > 0 THEN 1.0 END AS {b}")
            else:
                cells.append(f"CASE WHEN stddev_samp({a}) {f} > 0 AND stddev_samp({b}) {f} > 0 "
                             f"THEN covar_samp({a}, {b}) {f} / (stddev_samp({a}) {f} * stddev_samp({b}) {f}) END AS {b}")
        rows.append(f"SELECT '{a}' AS feature, " + ", ".join(cells) + " FROM d")
    cast = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC)
    return f"WITH d AS (SELECT {cast} FROM applicants) " + " UNION ALL ".join(rows)


CORRELATION_JOB_SQL = _correlation_sql()


def _splits_sql(max_bins: int) -> str:
    cast = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC)
    return f"""WITH d AS (SELECT {cast} FROM applicants),
long AS (UNPIVOT d ON {", ".join(NUMERIC)} INTO NAME column_name VALUE value),
h AS (SELECT column_name, value, count(*) AS cnt FROM long WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2),
t AS (SELECT column_name, sum(cnt) AS n, count(*) AS d FROM h GROUP BY 1),
w AS (SELECT h.*, t.n, t.d,
        sum(cnt) OVER (PARTITION BY column_name ORDER BY value) AS c_cur,
        row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS i,
        lag(value) OVER (PARTITION BY column_name ORDER BY value) AS v_prev
      FROM h JOIN t USING (column_name)),
z AS (SELECT *, CASE WHEN i >= 1 THEN ((2 * c_cur - cnt) * {max_bins + 1} - 1) // (2 * n) - i
                     ELSE 4611686018427387904 END AS z FROM w),
m AS (SELECT *, min(z) OVER (PARTITION BY column_name ORDER BY value
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS zp FROM z),
pts AS (SELECT column_name, (v_prev + value) / 2 AS threshold FROM m
        WHERE d > {max_bins} AND i >= 1 AND z >= least(0, zp)
        UNION ALL SELECT column_name, value FROM h JOIN t USING (column_name) WHERE d <= {max_bins})
SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY threshold) - 1 AS INTEGER) AS idx,
       threshold FROM pts"""


FIND_SPLITS_SQL = _splits_sql(32)


def _apply_splits_sql(max_bins: int) -> str:
    cols = []
    for c in NUMERIC:
        v = f"CAST(a.{c} AS DOUBLE)"
        binned = (f"coalesce((SELECT min(threshold) FROM s WHERE column_name = '{c}' AND threshold > {v}), "
                  f"(SELECT max(threshold) FROM s WHERE column_name = '{c}'))")
        cols.append(f"CASE WHEN {v} IS NULL OR isnan({v}) OR (SELECT d FROM t WHERE column_name = '{c}') <= {max_bins} "
                    f"THEN {v} ELSE {binned} END AS {c}")
    cast = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC)
    return f"""WITH s AS ({_splits_sql(max_bins)}),
d AS (SELECT {cast} FROM applicants),
long AS (UNPIVOT d ON {", ".join(NUMERIC)} INTO NAME column_name VALUE value),
t AS (SELECT column_name, count(DISTINCT value) AS d FROM long WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1)
SELECT a.app_id, {", ".join(cols)} FROM applicants a"""


APPLY_SPLITS_SQL = _apply_splits_sql(32)

APPLICANT_TRANSACTIONS_SQL = """SELECT app_id, list_filter(['age:' || age, 'work:' || work, 'house:' || house,
       'credit:' || credit, 'label:' || label], lambda x: x IS NOT NULL) AS items FROM applicants"""

_LOAN_ITEMSETS = """tx AS (SELECT row_number() OVER () AS tid, list_filter(['age:' || age, 'work:' || work,
       'house:' || house, 'credit:' || credit, 'label:' || label], lambda x: x IS NOT NULL) AS items FROM applicants),
sub AS (SELECT tid, list_sort(list_filter(items, lambda x, i: (m // (2 ** (i - 1))::BIGINT) % 2 = 1)) AS s
        FROM tx, range(1, 32) r(m)),
f AS (SELECT s AS items, count(DISTINCT tid) AS freq FROM sub WHERE len(s) > 0 GROUP BY s
      HAVING count(DISTINCT tid) >= ceil(0.2 * (SELECT count(*) FROM applicants)))"""

LOAN_ITEMSETS_JOB_SQL = f"WITH {_LOAN_ITEMSETS} SELECT items, freq FROM f"

LOAN_RULES_SQL = f"""WITH {_LOAN_ITEMSETS},
c AS (SELECT f.items, f.freq, y.y AS consequent, list_sort(list_filter(f.items, lambda x: x <> y.y)) AS antecedent
      FROM f, unnest(f.items) AS y(y) WHERE len(f.items) >= 2)
SELECT c.antecedent, c.consequent, c.freq / a.freq AS confidence
FROM c JOIN f a ON a.items = c.antecedent WHERE c.freq / a.freq >= 0.7"""

_MARGINS = """m AS (SELECT app_id, CAST(age AS DOUBLE) * 0.5 + CAST(work AS DOUBLE) * 0.8 + CAST(house AS DOUBLE) * 1.6
       + CAST(credit AS DOUBLE) * 0.7 + income * 0.00002 + debt_ratio * -1.5 AS score, CAST(label AS DOUBLE) AS label
FROM applicants WHERE age IS NOT NULL AND work IS NOT NULL AND house IS NOT NULL AND credit IS NOT NULL
  AND income IS NOT NULL AND NOT isnan(income) AND debt_ratio IS NOT NULL AND NOT isnan(debt_ratio)
  AND label IS NOT NULL)"""

SCORE_MARGINS_SQL = f"WITH {_MARGINS} SELECT * FROM m"

AREA_UNDER_ROC_SQL = f"""WITH {_MARGINS},
g AS (SELECT score, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS neg
      FROM m GROUP BY score),
b AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM g)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN CAST(sum(pos * below * 2 + pos * neg) AS BIGINT) / (CAST(sum(pos) AS BIGINT) * CAST(sum(neg) AS BIGINT) * 2)
       END AS auc FROM b"""

_FEATURES = [c for c in NUMERIC if c != "label"]
# For tables whose text columns have at most 10,000 distinct values, which stay as they are.
FEATURE_RELEVANCE_JOB_SQL = f"""WITH b AS ({APPLY_SPLITS_SQL}),
w AS (SELECT a.label AS y, {", ".join(f"CASE WHEN NOT isnan(b.{c}) THEN CAST(b.{c} AS VARCHAR) END AS {c}" for c in _FEATURES)},
             city, channel FROM applicants a JOIN b USING (app_id)),
l AS (UNPIVOT w ON {", ".join(_FEATURES)}, city, channel INTO NAME column_name VALUE x),
c AS (SELECT column_name, x, y, count(*) AS c FROM l WHERE y IS NOT NULL GROUP BY ALL),
s AS (SELECT *, sum(c) OVER (PARTITION BY column_name, x) AS cx, sum(c) OVER (PARTITION BY column_name, y) AS cy,
             sum(c) OVER (PARTITION BY column_name) AS n FROM c),
m AS (SELECT column_name, CAST(max(n) AS BIGINT) AS n, round(sum(c / n * ln(c * n / (cx * cy))), 9) AS mutual_information
      FROM s GROUP BY column_name)
SELECT *, CAST(row_number() OVER (ORDER BY mutual_information DESC, column_name) AS INTEGER) AS rank FROM m"""
