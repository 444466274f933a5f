"""Cleaning layoff events: one spelling per value, gaps filled, and names that may be one company."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.operators.graphs import connected_groups
from opsight.operators.joins import join_dimension
from opsight.plans.orders import only_value

LABELS = ["industry", "country", "stage"]


def trimmed_layoffs(lo: DataFrame) -> DataFrame:
    """Events without outer spaces, empty labels or full stops after countries; crypto in one spelling."""
    text = {c: F.trim(c) for c in ("company", *LABELS)}
    text["country"] = F.trim(F.rtrim("country", F.lit(" .")))
    labels = {c: F.nullif(text[c], F.lit("")) for c in LABELS}
    labels["industry"] = F.when(F.lower(labels["industry"]).startswith("crypto"), "Crypto").otherwise(labels["industry"])
    return lo.withColumns({"company": text["company"], **labels})


def main_spellings(trimmed: DataFrame) -> DataFrame:
    """The spelling on most rows for each value found in several: label, value, spelling.

    Values are one if they are equal in lower case. Ties go to the smallest in code point order.
    """
    values = F.array(*[F.struct(F.lit(c).alias("label"), F.col(c).alias("value")) for c in LABELS])
    counts = trimmed.select(F.inline(values)).where("value IS NOT NULL").groupBy("label", "value").agg(F.count(F.lit(1)).alias("rows"))
    by_rank = F.array_sort(F.collect_list(F.struct((-F.col("rows")).alias("fewer"), "value")))
    spelled = counts.groupBy("label", F.lower("value").alias("_folded")).agg(by_rank.alias("_ranked")).where(F.size("_ranked") > 1)
    others = F.explode(F.slice("_ranked", 2, F.size("_ranked"))).alias("_other")
    return spelled.select("label", F.col("_ranked")[0]["value"].alias("spelling"), others).select(
        "label", F.col("_other.value").alias("value"), "spelling"
    )


def clean_layoffs(trimmed: DataFrame, spellings: DataFrame) -> DataFrame:
    """Events in their main spellings, with gaps filled and without repeats or empty events.

    A missing industry is the one that all other events of the company agree on. Only
    events that lack one are joined, so a company with very many events moves no other rows.
    ``spellings`` is read once per label, so pass a stored table.
    """
    spelled = trimmed
    for label in LABELS:
        renamed = spellings.where(F.col("label") == label).select(F.col("value").alias(label), F.col("spelling").alias("_main"))
        spelled = join_dimension(spelled, renamed, label, "left").withColumn(label, F.coalesce("_main", label)).drop("_main")
    known = spelled.groupBy("company").agg(only_value("industry").alias("_agreed")).where("_agreed IS NOT NULL")
    gaps = spelled.where("industry IS NULL").join(known, "company", "left").withColumn("industry", F.col("_agreed"))
    filled = spelled.where("industry IS NOT NULL").unionByName(gaps.drop("_agreed"))
    return filled.where("total_laid_off IS NOT NULL OR percentage_laid_off IS NOT NULL").select(trimmed.columns).distinct()


def company_aliases(lo: DataFrame) -> DataFrame:
    """Each company name with the main name and the size of its group of similar names.

    Names are similar if one added, removed or replaced character makes them equal, in lower
    case and without spaces. Chains of similar names form a group; its main name is the one on
    most events, ties to the smallest in code point order.

    Every name is filed under each place and text that lacks the character there, and
    under each place where it could itself lack one. All names filed together are similar,
    so no pair is compared, and at most one name per character meets in a file.
    """
    names = lo.groupBy("company").agg(F.count(F.lit(1)).alias("rows")).withColumn("name", F.translate(F.lower("company"), " ", ""))
    size = F.length("name")
    places = names.select("name").distinct().withColumn("place", F.explode(F.sequence(F.lit(1), size + 1)))
    without = F.concat(F.expr("substring(name, 1, place - 1)"), F.expr("substring(name, place + 1)"))
    texts = F.when(F.col("place") <= size, F.array("name", without)).otherwise(F.array("name"))
    files = places.select("name", "place", F.explode(texts).alias("text")).groupBy("place", F.md5("text").alias("text"))
    together = files.agg(F.array_sort(F.collect_set("name")).alias("names")).where(F.size("names") > 1)
    groups = connected_groups(together.select(F.col("names")[0].alias("a"), F.explode("names").alias("b")))
    grouped = names.join(groups.withColumnRenamed("node", "name"), "name", "left").withColumn("group", F.coalesce("first_node", "name"))
    main = grouped.groupBy("group").agg(
        F.min(F.struct((-F.col("rows")).alias("fewer"), "company"))["company"].alias("main_name"),
        F.count(F.lit(1)).alias("group_size"),
    )
    return grouped.join(main, grouped["group"].eqNullSafe(main["group"])).select("company", "main_name", "group_size")


# Reference statements (DuckDB), over the tables as views.

CLEAN_LAYOFFS_SQL = """
WITH t AS (
  SELECT trim(company, ' ') AS company, NULLIF(trim(industry, ' '), '') AS industry,
         NULLIF(ltrim(rtrim(country, ' .'), ' '), '') AS country, NULLIF(trim(stage, ' '), '') AS stage,
         date, total_laid_off, percentage_laid_off, funds_raised_millions FROM layoffs),
c AS (SELECT * REPLACE (CASE WHEN lower(industry) LIKE 'crypto%' THEN 'Crypto' ELSE industry END AS industry) FROM t),
i AS (SELECT lower(v) AS k, arg_min(v, (-n, v)) AS main FROM (SELECT industry AS v, COUNT(*) AS n FROM c GROUP BY 1) GROUP BY 1),
n AS (SELECT lower(v) AS k, arg_min(v, (-n, v)) AS main FROM (SELECT country AS v, COUNT(*) AS n FROM c GROUP BY 1) GROUP BY 1),
s AS (SELECT lower(v) AS k, arg_min(v, (-n, v)) AS main FROM (SELECT stage AS v, COUNT(*) AS n FROM c GROUP BY 1) GROUP BY 1),
m AS (
  SELECT c.* REPLACE (i.main AS industry, n.main AS country, s.main AS stage) FROM c
  LEFT JOIN i ON lower(industry) = i.k LEFT JOIN n ON lower(country) = n.k LEFT JOIN s ON lower(stage) = s.k),
agreed AS (SELECT company, MIN(industry) AS industry FROM m GROUP BY company HAVING COUNT(DISTINCT industry) = 1)
SELECT DISTINCT m.* REPLACE (COALESCE(m.industry, a.industry) AS industry)
FROM m LEFT JOIN agreed a ON m.company = a.company
WHERE total_laid_off IS NOT NULL OR percentage_laid_off IS NOT NULL
"""

# Compares all pairs of names, so it is meant for small tables.
COMPANY_ALIASES_SQL = """
WITH RECURSIVE stored AS (SELECT company, COUNT(*) AS n, replace(lower(company), ' ', '') AS name FROM layoffs GROUP BY company),
names AS (SELECT DISTINCT name FROM stored),
near AS (
  SELECT a.name AS a, b.name AS b FROM names a JOIN names b
  ON abs(length(a.name) - length(b.name)) <= 1 AND levenshtein(a.name, b.name) <= 1),
reached(a, b) AS (SELECT a, b FROM near UNION SELECT r.a, near.b FROM reached r JOIN near ON r.b = near.a),
grouped AS (SELECT company, n, first FROM stored JOIN (SELECT a AS name, MIN(b) AS first FROM reached GROUP BY a) USING (name))
SELECT company, first_value(company) OVER (PARTITION BY first ORDER BY n DESC, company) AS main_name,
       COUNT(*) OVER (PARTITION BY first) AS group_size
FROM grouped
"""
