"""Layoff analyses bound to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from opsight.plans import companies, layoffs
from opsight.sources.sinks import run_folder, write_table
from opsight.sources.tables import read_table


def layoff_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest head count and largest fraction over all events."""
    return layoffs.layoff_extremes(read_table(spark, tables_dir, "layoffs"))


def full_layoffs_by_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with fraction 1, largest head count first."""
    return layoffs.full_layoffs_by_size(read_table(spark, tables_dir, "layoffs"))


def full_layoffs_by_funding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with fraction 1, best funded first."""
    return layoffs.full_layoffs_by_funding(read_table(spark, tables_dir, "layoffs"))


def layoffs_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Head count per company, largest first."""
    return layoffs.layoffs_by_company(read_table(spark, tables_dir, "layoffs"))


def layoffs_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Head count per country, largest first."""
    return layoffs.layoffs_by_country(read_table(spark, tables_dir, "layoffs"))


def funding_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funding summed over events per country, largest first."""
    return layoffs.funding_by_country(read_table(spark, tables_dir, "layoffs"))


def daily_layoff_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest head count and funding per announcement date."""
    return layoffs.daily_layoff_peaks(read_table(spark, tables_dir, "layoffs"))


def layoff_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last and first announcement date."""
    return layoffs.layoff_date_range(read_table(spark, tables_dir, "layoffs"))


def yearly_layoff_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest head count and funding per calendar year (NULL dates form a NULL year)."""
    return layoffs.yearly_layoff_peaks(read_table(spark, tables_dir, "layoffs"))


def yearly_layoff_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total head count and funding per calendar year."""
    return layoffs.yearly_layoff_totals(read_table(spark, tables_dir, "layoffs"))


def industry_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak and total head count and funding per industry, most affected first."""
    return layoffs.industry_impact(read_table(spark, tables_dir, "layoffs"))


def stage_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak and total head count and funding per funding stage, most affected first."""
    return layoffs.stage_impact(read_table(spark, tables_dir, "layoffs"))


def layoff_fraction_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of laid-off fractions per company (a score that can exceed 1)."""
    return layoffs.layoff_fraction_by_company(read_table(spark, tables_dir, "layoffs"))


def layoff_fraction_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of laid-off fractions per country."""
    return layoffs.layoff_fraction_by_country(read_table(spark, tables_dir, "layoffs"))


def layoff_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six measures per calendar month with years pooled, December first."""
    return layoffs.layoff_seasonality(read_table(spark, tables_dir, "layoffs"))


def monthly_layoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Head count per year-month in time order; events without a date are dropped."""
    return layoffs.monthly_layoffs(read_table(spark, tables_dir, "layoffs"))


def rolling_monthly_layoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly head count with its running total; months without events are not filled."""
    return layoffs.rolling_monthly_layoffs(read_table(spark, tables_dir, "layoffs"))


def top_companies_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies in the top ``n`` dense ranks of yearly head count, per year (ties kept)."""
    return layoffs.top_companies_per_year(read_table(spark, tables_dir, "layoffs"))


def layoff_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months whose head count exceeds ``factor`` times the mean of the trailing months."""
    return layoffs.layoff_waves(read_table(spark, tables_dir, "layoffs"))


def layoff_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's rounds of layoffs, numbered, with the days between them."""
    return layoffs.layoff_rounds(read_table(spark, tables_dir, "layoffs"))


def clean_layoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with one spelling per value, gaps filled and repeats removed, stored and read back.

    Also stores the spellings that it replaced.
    """
    folder = run_folder(spark, "clean_layoffs")
    trimmed = companies.trimmed_layoffs(read_table(spark, tables_dir, "layoffs"))
    spellings = write_table(companies.main_spellings(trimmed), os.path.join(folder, "spellings"))
    return write_table(companies.clean_layoffs(trimmed, spellings), os.path.join(folder, "layoffs"))


def company_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company names that may be spellings of one company, grouped under a main name."""
    return companies.company_aliases(read_table(spark, tables_dir, "layoffs"))
