"""Link-graph jobs over the ``links`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelflow.operators.graph import pagerank
from reelflow.plans.tables import table


def pagerank_job(spark: SparkSession, data_dir: str, iterations: int = 100) -> DataFrame:
    """(node, rank) after 100 rounds of undamped PageRank over the link graph."""
    return pagerank(table(spark, data_dir, "links"), iterations)


def _pagerank_sql(iterations: int) -> str:
    ctes = ["l AS (SELECT e.src, e.dst, count(*) / any_value(d.deg) AS w FROM links e "
            "JOIN (SELECT src, count(*) AS deg FROM links GROUP BY src) d USING (src) GROUP BY e.src, e.dst)",
            "r0 AS (SELECT DISTINCT src AS node, 1.0::DOUBLE AS rank FROM links)"]
    for i in range(1, iterations + 1):
        ctes.append(f"r{i} AS (SELECT l.dst AS node, sum(l.w * r.rank) AS rank FROM l JOIN r{i - 1} r "
                    f"ON l.src = r.node GROUP BY l.dst)")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT node, rank FROM r{iterations}"


PAGERANK_JOB_SQL = _pagerank_sql(100)
