"""Report job: from saved fractional counts to country-group series, shares and ranking.

The report reads the counts a sector run wrote (checking the three required
columns), folds them into the configured country groups inside a year window,
and writes three tables: the group series, the group shares (the data behind a
stacked share chart) and the country ranking over all years.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patfrac.operators.report import country_ranking, group_series, load_country_groups, ranking_column_names
from patfrac.sources.sinks import read_counts, stage_parquet, write_csv

# Built-in report settings; a report configuration overrides any of them.
REPORT_DEFAULTS = {"start": 1980, "end": None, "recent_start": 2010}
# The window of the shipped report configuration.
SHIPPED_REPORT_CONFIG = {"start": 1985, "end": 2023}


@dataclass
class ReportResult:
    series: DataFrame
    shares: DataFrame
    ranking: DataFrame
    out_dir: str


def report_settings(config: Mapping[str, object] | None = None) -> dict:
    """Built-in settings overlaid with ``config`` (unknown keys are refused)."""
    settings = dict(REPORT_DEFAULTS)
    for k, v in (config or {}).items():
        if k not in REPORT_DEFAULTS:
            raise ValueError(f"unknown report setting {k!r}")
        settings[k] = v
    return settings


def ranking_file(ranking: DataFrame, recent_start: int) -> DataFrame:
    """The ranking as written for readers: totals named by the year ranges they cover.

    For example ``fractional_1978_2024`` and ``fractional_2010_2024``.  Should
    the two names coincide (``recent_start`` is the first year), the recent
    total is suffixed ``_recent`` so that both columns are kept.
    """
    first = ranking.select("first_year", "last_year").first()
    if first is None:
        return ranking.select("country", "fractional_all", "fractional_recent")
    all_name, recent_name = ranking_column_names(first.first_year, first.last_year, recent_start)
    if recent_name == all_name:
        recent_name = f"{recent_name}_recent"
    return ranking.select(
        "country", F.col("fractional_all").alias(all_name), F.col("fractional_recent").alias(recent_name)
    )


def build_report(
    spark: SparkSession,
    counts_path: str,
    groups_df: DataFrame,
    out_dir: str,
    config: Mapping[str, object] | None = None,
) -> ReportResult:
    """Read counts saved at ``counts_path`` and write series, shares and ranking under ``out_dir``."""
    s = report_settings(config)
    counts = read_counts(spark, counts_path)
    groups = load_country_groups(groups_df)
    table = stage_parquet(
        group_series(counts, groups, start=s["start"], end=s["end"]), f"{out_dir}/group_table"
    )
    series = table.select("filing_year", "country_group", "group_order", "fractional_patents")
    shares = table.select("filing_year", "country_group", "share")
    write_csv(series, f"{out_dir}/group_series", single_file=True)
    write_csv(shares, f"{out_dir}/group_shares", single_file=True)
    ranking = stage_parquet(country_ranking(counts, recent_start=int(s["recent_start"])), f"{out_dir}/ranking_table")
    write_csv(ranking_file(ranking, int(s["recent_start"])), f"{out_dir}/country_ranking", single_file=True)
    return ReportResult(series=series, shares=shares, ranking=ranking, out_dir=out_dir)
