"""Layoffs exploration: extremes, breakdowns, seasonality, running totals, top companies.

Short forms: laid_off = total_laid_off, pct = percentage_laid_off,
funds = funds_raised_millions. Text keys are compared exactly; a NULL key
forms its own group unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsight.operators.ranking import keep_ranks, rank_within
from opsight.operators.summaries import breakdown

LAID = "total_laid_off"
PCT = "percentage_laid_off"
FUNDS = "funds_raised_millions"


def _month(c: str = "date") -> Column:
    return F.date_format(c, "yyyy-MM")


def layoff_extremes(lo: DataFrame) -> DataFrame:
    """Largest head count and largest fraction over all events."""
    return lo.agg(F.max(LAID).alias("max_laid_off"), F.max(PCT).alias("max_pct"))


def full_layoffs_by_size(lo: DataFrame) -> DataFrame:
    """Events with fraction 1, largest head count first."""
    return lo.where(F.col(PCT) == 1).orderBy(F.col(LAID).desc_nulls_last())


def full_layoffs_by_funding(lo: DataFrame) -> DataFrame:
    """Events with fraction 1, best funded first."""
    return lo.where(F.col(PCT) == 1).orderBy(F.col(FUNDS).desc_nulls_last())


def _sum_by(lo: DataFrame, key: str, value: str, name: str) -> DataFrame:
    return lo.groupBy(key).agg(F.sum(value).alias(name)).orderBy(F.col(name).desc_nulls_last())


def layoffs_by_company(lo: DataFrame) -> DataFrame:
    """Head count per company, largest first."""
    return _sum_by(lo, "company", LAID, "sum_laid_off")


def layoffs_by_country(lo: DataFrame) -> DataFrame:
    """Head count per country, largest first."""
    return _sum_by(lo, "country", LAID, "sum_laid_off")


def funding_by_country(lo: DataFrame) -> DataFrame:
    """Funding summed over events per country, largest first."""
    return _sum_by(lo, "country", FUNDS, "sum_funds")


def daily_layoff_peaks(lo: DataFrame) -> DataFrame:
    """Largest head count and funding per announcement date."""
    return lo.groupBy("date").agg(F.max(LAID).alias("max_laid_off"), F.max(FUNDS).alias("max_funds"))


def layoff_date_range(lo: DataFrame) -> DataFrame:
    """Last and first announcement date."""
    return lo.agg(F.max("date").alias("max_date"), F.min("date").alias("min_date"))


def yearly_layoff_peaks(lo: DataFrame) -> DataFrame:
    """Largest head count and funding per calendar year (NULL dates form a NULL year)."""
    return lo.groupBy(F.year("date").alias("year")).agg(
        F.max(LAID).alias("max_laid_off"), F.max(FUNDS).alias("max_funds")
    )


def yearly_layoff_totals(lo: DataFrame) -> DataFrame:
    """Total head count and funding per calendar year."""
    return lo.groupBy(F.year("date").alias("year")).agg(
        F.sum(LAID).alias("sum_laid_off"), F.sum(FUNDS).alias("sum_funds")
    )


def _impact(lo: DataFrame, key: str) -> DataFrame:
    measures = ["max_laid_off", "max_funds", "sum_laid_off", "sum_funds"]
    return (
        lo.groupBy(key)
        .agg(
            F.max(LAID).alias("max_laid_off"),
            F.max(FUNDS).alias("max_funds"),
            F.sum(LAID).alias("sum_laid_off"),
            F.sum(FUNDS).alias("sum_funds"),
        )
        .orderBy(*[F.col(m).desc_nulls_last() for m in measures])
    )


def industry_impact(lo: DataFrame) -> DataFrame:
    """Peak and total head count and funding per industry, most affected first."""
    return _impact(lo, "industry")


def stage_impact(lo: DataFrame) -> DataFrame:
    """Peak and total head count and funding per funding stage, most affected first."""
    return _impact(lo, "stage")


def layoff_fraction_by_company(lo: DataFrame) -> DataFrame:
    """Sum of laid-off fractions per company (a score that can exceed 1)."""
    return _sum_by(lo, "company", PCT, "sum_pct")


def layoff_fraction_by_country(lo: DataFrame) -> DataFrame:
    """Sum of laid-off fractions per country."""
    return _sum_by(lo, "country", PCT, "sum_pct")


def layoff_seasonality(lo: DataFrame) -> DataFrame:
    """Six measures per calendar month with years pooled, December first."""
    return (
        lo.groupBy(F.date_format("date", "MM").alias("month"))
        .agg(
            F.sum(PCT).alias("sum_pct"),
            F.max(PCT).alias("max_pct"),
            F.max(LAID).alias("max_laid_off"),
            F.max(FUNDS).alias("max_funds"),
            F.sum(LAID).alias("sum_laid_off"),
            F.sum(FUNDS).alias("sum_funds"),
        )
        .orderBy(F.col("month").desc_nulls_last())
    )


def monthly_layoffs(lo: DataFrame) -> DataFrame:
    """Head count per year-month in time order; events without a date are dropped."""
    return (
        lo.where(F.col("date").isNotNull())
        .groupBy(_month().alias("month"))
        .agg(F.sum(LAID).alias("sum_laid_off"))
        .orderBy("month")
    )


def rolling_monthly_layoffs(lo: DataFrame) -> DataFrame:
    """Monthly head count with its running total; months without events are not filled.

    One row per month: the running window covers a calendar-bounded table.
    """
    monthly = monthly_layoffs(lo).withColumnRenamed("sum_laid_off", "total_off")
    running = F.sum("total_off").over(Window.orderBy("month"))
    return monthly.withColumn("rolling_total", running).orderBy("month")


def top_companies_per_year(lo: DataFrame, n: int = 5) -> DataFrame:
    """Companies in the top ``n`` dense ranks of yearly head count, per year (ties kept)."""
    yearly = (
        lo.where(F.col("date").isNotNull())
        .groupBy("company", F.year("date").alias("years"))
        .agg(F.sum(LAID).alias("total_off"))
    )
    ranked = rank_within(yearly, ["years"], [F.col("total_off").desc_nulls_last()], "ranking", dense=True)
    return keep_ranks(ranked, "ranking", at_most=n)


def layoff_waves(lo: DataFrame, factor: float = 1.5, trailing_months: int = 12) -> DataFrame:
    """Months whose head count exceeds ``factor`` times the mean of the trailing months.

    The trailing window covers the ``trailing_months`` calendar months before
    each month, from the first month with a head count on. Quiet months count as
    0. The first month has no baseline and is left out; ``ratio`` is NULL after a
    wholly quiet window. One row per month: the window runs over a
    calendar-bounded table.
    """
    monthly = (
        lo.where(F.col("date").isNotNull() & F.col(LAID).isNotNull())
        .groupBy(F.year("date").alias("_y"), F.month("date").alias("_m"))
        .agg(F.sum(LAID).alias("total_off"))
        .withColumn("_index", F.col("_y") * 12 + F.col("_m") - 1)
    )
    trailing = Window.orderBy("_index").rangeBetween(-trailing_months, -1)
    return (
        monthly.withColumn("_months", F.least(F.lit(trailing_months), F.col("_index") - F.min("_index").over(Window.orderBy("_index"))))
        .withColumn("trailing_avg", F.coalesce(F.sum("total_off").over(trailing), F.lit(0)) / F.nullif("_months", F.lit(0)))
        .where(F.col("total_off") > F.lit(factor) * F.col("trailing_avg"))
        .select(
            F.format_string("%04d-%02d", "_y", "_m").alias("month"),
            "total_off",
            "trailing_avg",
            (F.col("total_off") / F.nullif("trailing_avg", F.lit(0.0))).alias("ratio"),
        )
        .orderBy("month")
    )


def layoff_rounds(lo: DataFrame) -> DataFrame:
    """Each company's rounds of layoffs in date order, with the days since the one before.

    A round is all events of a company on one date; events without a date are left out. The
    head count is NULL if no event of the round has one, and the running total skips it.
    Events are summed before the window, which then holds one row per company and date.
    """
    rounds = lo.where(F.col("date").isNotNull()).groupBy("company", "date").agg(F.sum(LAID).alias("laid_off"))
    in_order = Window.partitionBy("company").orderBy("date")
    return rounds.select(
        "company",
        "date",
        F.row_number().over(in_order).alias("round"),
        F.date_diff("date", F.lag("date").over(in_order)).alias("days_since_last"),
        "laid_off",
        F.sum("laid_off").over(in_order).alias("laid_off_so_far"),
    )


def breakdown_dimensions() -> dict[str, Column]:
    """The six groupings of the layoff summary, as (name, key expression)."""
    return {
        "company": F.col("company"),
        "country": F.col("country"),
        "industry": F.col("industry"),
        "stage": F.col("stage"),
        "year": F.date_format("date", "yyyy"),
        "month": _month(),
    }


def layoff_breakdowns(lo: DataFrame) -> DataFrame:
    """One summary table of layoff measures per company, country, industry, stage, year and month."""
    measures = [
        F.count(F.lit(1)).alias("events"),
        F.sum(LAID).alias("sum_laid_off"),
        F.max(LAID).alias("max_laid_off"),
        F.sum(FUNDS).alias("sum_funds"),
        F.max(FUNDS).alias("max_funds"),
        F.sum(PCT).alias("sum_pct"),
    ]
    slim = lo.select("company", "country", "industry", "stage", "date", LAID, FUNDS, PCT)
    return breakdown(slim, breakdown_dimensions(), measures)


# Reference statements (DuckDB), over the layoffs table as a view.

LAYOFF_EXTREMES_SQL = """
SELECT MAX(total_laid_off) AS max_laid_off, MAX(percentage_laid_off) AS max_pct FROM layoffs
"""

FULL_LAYOFFS_BY_SIZE_SQL = """
SELECT * FROM layoffs WHERE percentage_laid_off = 1 ORDER BY total_laid_off DESC NULLS LAST
"""

FULL_LAYOFFS_BY_FUNDING_SQL = """
SELECT * FROM layoffs WHERE percentage_laid_off = 1 ORDER BY funds_raised_millions DESC NULLS LAST
"""

LAYOFFS_BY_COMPANY_SQL = """
SELECT company, CAST(SUM(total_laid_off) AS BIGINT) AS sum_laid_off
FROM layoffs GROUP BY company ORDER BY sum_laid_off DESC NULLS LAST
"""

LAYOFFS_BY_COUNTRY_SQL = """
SELECT country, CAST(SUM(total_laid_off) AS BIGINT) AS sum_laid_off
FROM layoffs GROUP BY country ORDER BY sum_laid_off DESC NULLS LAST
"""

FUNDING_BY_COUNTRY_SQL = """
SELECT country, CAST(SUM(funds_raised_millions) AS BIGINT) AS sum_funds
FROM layoffs GROUP BY country ORDER BY sum_funds DESC NULLS LAST
"""

DAILY_LAYOFF_PEAKS_SQL = """
SELECT date, MAX(total_laid_off) AS max_laid_off, MAX(funds_raised_millions) AS max_funds
FROM layoffs GROUP BY date
"""

LAYOFF_DATE_RANGE_SQL = "SELECT MAX(date) AS max_date, MIN(date) AS min_date FROM layoffs"

YEARLY_LAYOFF_PEAKS_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, MAX(total_laid_off) AS max_laid_off,
       MAX(funds_raised_millions) AS max_funds
FROM layoffs GROUP BY year(date)
"""

YEARLY_LAYOFF_TOTALS_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(SUM(total_laid_off) AS BIGINT) AS sum_laid_off,
       CAST(SUM(funds_raised_millions) AS BIGINT) AS sum_funds
FROM layoffs GROUP BY year(date)
"""

_IMPACT = """
SELECT {key}, MAX(total_laid_off) AS max_laid_off, MAX(funds_raised_millions) AS max_funds,
       CAST(SUM(total_laid_off) AS BIGINT) AS sum_laid_off,
       CAST(SUM(funds_raised_millions) AS BIGINT) AS sum_funds
FROM layoffs GROUP BY {key}
ORDER BY max_laid_off DESC NULLS LAST, max_funds DESC NULLS LAST,
         sum_laid_off DESC NULLS LAST, sum_funds DESC NULLS LAST
"""

INDUSTRY_IMPACT_SQL = _IMPACT.format(key="industry")

STAGE_IMPACT_SQL = _IMPACT.format(key="stage")

LAYOFF_FRACTION_BY_COMPANY_SQL = """
SELECT company, CAST(SUM(percentage_laid_off) AS DECIMAL(15,4)) AS sum_pct
FROM layoffs GROUP BY company ORDER BY sum_pct DESC NULLS LAST
"""

LAYOFF_FRACTION_BY_COUNTRY_SQL = """
SELECT country, CAST(SUM(percentage_laid_off) AS DECIMAL(15,4)) AS sum_pct
FROM layoffs GROUP BY country ORDER BY sum_pct DESC NULLS LAST
"""

LAYOFF_SEASONALITY_SQL = """
SELECT strftime(date, '%m') AS month,
       CAST(SUM(percentage_laid_off) AS DECIMAL(15,4)) AS sum_pct, MAX(percentage_laid_off) AS max_pct,
       MAX(total_laid_off) AS max_laid_off, MAX(funds_raised_millions) AS max_funds,
       CAST(SUM(total_laid_off) AS BIGINT) AS sum_laid_off,
       CAST(SUM(funds_raised_millions) AS BIGINT) AS sum_funds
FROM layoffs GROUP BY strftime(date, '%m') ORDER BY month DESC NULLS LAST
"""

MONTHLY_LAYOFFS_SQL = """
SELECT strftime(date, '%Y-%m') AS month, CAST(SUM(total_laid_off) AS BIGINT) AS sum_laid_off
FROM layoffs WHERE date IS NOT NULL GROUP BY strftime(date, '%Y-%m') ORDER BY month
"""

ROLLING_MONTHLY_LAYOFFS_SQL = """
WITH m AS (SELECT strftime(date, '%Y-%m') AS month, SUM(total_laid_off) AS total_off
           FROM layoffs WHERE date IS NOT NULL GROUP BY strftime(date, '%Y-%m'))
SELECT month, CAST(total_off AS BIGINT) AS total_off,
       CAST(SUM(total_off) OVER (ORDER BY month) AS BIGINT) AS rolling_total
FROM m ORDER BY month
"""

TOP_COMPANIES_PER_YEAR_SQL = """
WITH y AS (SELECT company, CAST(year(date) AS INTEGER) AS years, CAST(SUM(total_laid_off) AS BIGINT) AS total_off
           FROM layoffs WHERE date IS NOT NULL GROUP BY company, year(date)),
r AS (SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY years ORDER BY total_off DESC NULLS LAST) AS INTEGER)
                  AS ranking
      FROM y)
SELECT * FROM r WHERE ranking <= 5
"""

_BREAKDOWN = """
SELECT '{name}' AS dimension, CAST({value} AS VARCHAR) AS value, COUNT(*) AS events,
       CAST(SUM(total_laid_off) AS BIGINT) AS sum_laid_off, MAX(total_laid_off) AS max_laid_off,
       CAST(SUM(funds_raised_millions) AS BIGINT) AS sum_funds, MAX(funds_raised_millions) AS max_funds,
       CAST(SUM(percentage_laid_off) AS DECIMAL(15,4)) AS sum_pct
FROM layoffs GROUP BY {value}"""

LAYOFF_BREAKDOWNS_SQL = " UNION ALL ".join(
    _BREAKDOWN.format(name=name, value=value)
    for name, value in [
        ("company", "company"),
        ("country", "country"),
        ("industry", "industry"),
        ("stage", "stage"),
        ("year", "strftime(date, '%Y')"),
        ("month", "strftime(date, '%Y-%m')"),
    ]
)

LAYOFF_WAVES_SQL = """
WITH m AS (SELECT year(date) AS y, month(date) AS mo, SUM(total_laid_off) AS total_off
           FROM layoffs WHERE date IS NOT NULL AND total_laid_off IS NOT NULL GROUP BY year(date), month(date)),
w AS (SELECT y, mo, total_off,
             COALESCE(SUM(total_off) OVER (ORDER BY y * 12 + mo - 1 RANGE BETWEEN 12 PRECEDING AND 1 PRECEDING), 0)
               / NULLIF(LEAST(12, y * 12 + mo - 1 - MIN(y * 12 + mo - 1) OVER ()), 0) AS trailing_avg
      FROM m)
SELECT printf('%04d-%02d', y, mo) AS month, CAST(total_off AS BIGINT) AS total_off, trailing_avg,
       total_off / NULLIF(trailing_avg, 0) AS ratio
FROM w WHERE total_off > 1.5 * trailing_avg ORDER BY month
"""

LAYOFF_ROUNDS_SQL = """
SELECT company, date, CAST(ROW_NUMBER() OVER w AS INTEGER) AS round,
       CAST(date_diff('day', LAG(date) OVER w, date) AS INTEGER) AS days_since_last, laid_off,
       CAST(SUM(laid_off) OVER w AS BIGINT) AS laid_off_so_far
FROM (SELECT company, date, CAST(SUM(total_laid_off) AS BIGINT) AS laid_off
      FROM layoffs WHERE date IS NOT NULL GROUP BY company, date)
WINDOW w AS (PARTITION BY company ORDER BY date)
"""
