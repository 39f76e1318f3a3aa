"""Sector selection: which publications belong to a technology sector.

Everything here is a narrow (map-only) transformation of the publication feed:
an office filter pushed into the Parquet scan, then array functions over each
publication's IPC codes and inventor countries.  No shuffle is needed until the
keys are deduplicated.

Expensive rule expressions are evaluated once per row: where a row is kept or
dropped by a computed value, the value is computed in a projection and the
row is dropped by exploding a null array, which the optimizer does not rewrite
into a second evaluation (a plain filter on an alias would be pushed below the
projection and recompute the expression).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patfrac.functions.rules import RuleSet

PCT_OFFICE = "WO"

WO_COLUMNS = (
    "publication_number",
    "application_number",
    "pct_number",
    "filing_date",
    "ipc",
    "inventor_harmonized",
    "ingested_at",
)


def filter_office(pubs: DataFrame, office: str = PCT_OFFICE) -> DataFrame:
    """Rows whose publishing office is exactly ``office`` (case-sensitive, untrimmed)."""
    return pubs.where(F.col("country_code") == F.lit(office))


def wo_publications(pubs: DataFrame, office: str = PCT_OFFICE) -> DataFrame:
    """PCT publications with the columns the sector selections need, repeats kept."""
    return filter_office(pubs, office).select(*WO_COLUMNS)


def ipc_codes() -> F.Column:
    """The array of IPC code strings of a publication (nested-field projection)."""
    return F.col("ipc.code")


def inventor_countries() -> F.Column:
    """The array of inventor country codes of a publication (nested-field projection)."""
    return F.col("inventor_harmonized.country_code")


def distinct_code_count(codes) -> F.Column:
    """Number of distinct non-null codes; 0 for a null or empty list."""
    return F.coalesce(F.array_size(F.array_distinct(F.array_compact(codes))), F.lit(0)).cast("bigint")


def distinct_countries(countries) -> F.Column:
    """Distinct non-null inventor countries (an empty string is a country)."""
    return F.array_distinct(F.array_compact(countries))


def publication_code_counts(pubs: DataFrame, biotech: RuleSet, office: str = PCT_OFFICE) -> DataFrame:
    """Per PCT record: distinct IPC codes and entries matching a sector rule (repeats counted)."""
    codes = ipc_codes()
    return filter_office(pubs, office).select(
        "publication_number",
        "ingested_at",
        distinct_code_count(codes).alias("total_ipc_count"),
        biotech.array_match_count(codes).alias("matched_ipc_count"),
    )


def code_filter(pubs: DataFrame, rules: RuleSet, office: str = PCT_OFFICE) -> DataFrame:
    """PCT records carrying at least one code that satisfies a rule; repeats stay."""
    return filter_office(pubs, office).where(rules.array_has_match(ipc_codes())).select(
        "publication_number", "ingested_at"
    )


def inventor_country_rows(pubs: DataFrame, office: str = PCT_OFFICE) -> DataFrame:
    """One row per PCT record and distinct non-null inventor country of its list."""
    return filter_office(pubs, office).select(
        "publication_number",
        "ingested_at",
        F.explode(distinct_countries(inventor_countries())).alias("inventor_country"),
    )


def select_by_rules(pubs: DataFrame, rules: RuleSet, office: str = PCT_OFFICE) -> DataFrame:
    """Sector selection for an any-rule sector (such as biotech).

    Keeps PCT records with a matching code, one row per distinct non-null
    inventor country (records naming none disappear), with the number of
    distinct codes and of matching entries.
    """
    staged = filter_office(pubs, office).select(
        "publication_number",
        "application_number",
        "pct_number",
        "filing_date",
        distinct_code_count(ipc_codes()).alias("total_ipc_count"),
        rules.array_match_count(ipc_codes()).alias("matched_ipc_count"),
        distinct_countries(inventor_countries()).alias("_countries"),
    )
    return staged.select(
        "publication_number",
        "application_number",
        "pct_number",
        "filing_date",
        F.explode(F.when(F.col("matched_ipc_count") > 0, F.col("_countries"))).alias("inventor_country"),
        "total_ipc_count",
        "matched_ipc_count",
    )


def select_all_pct(pubs: DataFrame, office: str = PCT_OFFICE) -> DataFrame:
    """All PCT records naming an inventor country, one row per distinct country (no code rule).

    This is the whole-office baseline a sector is compared with.
    """
    return filter_office(pubs, office).select(
        "publication_number",
        "application_number",
        "pct_number",
        "filing_date",
        F.explode(distinct_countries(inventor_countries())).alias("inventor_country"),
    )


def primary_category(rules: RuleSet, codes=None) -> F.Column:
    """Lowest group number among the codes' classifications; null when none is classified."""
    return rules.array_min_group(ipc_codes() if codes is None else codes)


def publication_category(pubs: DataFrame, taxonomy: RuleSet, office: str = PCT_OFFICE) -> DataFrame:
    """Per PCT record, its primary category or null (records are kept either way)."""
    return filter_office(pubs, office).select(
        "publication_number", "ingested_at", primary_category(taxonomy).alias("ict_category")
    )


def select_by_taxonomy(
    pubs: DataFrame, taxonomy: RuleSet, office: str = PCT_OFFICE, category_col: str = "ict_category"
) -> DataFrame:
    """Sector selection for a taxonomy sector (such as ICT): classified PCT records only."""
    return filter_office(pubs, office).select(
        "publication_number",
        "filing_date",
        F.explode(F.array_compact(F.array(primary_category(taxonomy)))).alias(category_col),
    )


def ipc_code_classes(pubs: DataFrame, taxonomy: RuleSet, any_rules: RuleSet) -> DataFrame:
    """Each distinct code of the feed (any office) with its taxonomy group and any-rule flag.

    Codes are deduplicated first (a partial aggregate per task), so each rule
    expression runs once per distinct code rather than once per entry.
    """
    codes = (
        pubs.select(F.explode(ipc_codes()).alias("code")).where(F.col("code").isNotNull()).distinct()
    )
    return codes.select(
        "code",
        taxonomy.first_group(F.col("code")).alias("ict_group"),
        any_rules.any_include(F.col("code")).alias("biotech"),
    )


def _matcher(pattern: str):
    return lambda c: c.rlike(pattern)


def _equals(value: int):
    return lambda x: x == F.lit(value)


def rule_hit_counts(
    pubs: DataFrame, any_rules: RuleSet, taxonomy: RuleSet, office: str = PCT_OFFICE
) -> DataFrame:
    """Per rule: code entries it catches and records with at least one caught entry.

    Any-rule sectors catch an entry whenever the include pattern matches;
    taxonomy rules catch an entry only when they are its first satisfied rule,
    so shadowed rules show low counts.  One pass computes per-record hit counts
    for every rule; a global aggregate (partial per task) sums them.
    """
    codes = ipc_codes()
    first_ids = F.transform(codes, lambda c: taxonomy.first_rule_id(c))
    staged = filter_office(pubs, office).select(first_ids.alias("_first"), codes.alias("_codes"))
    exprs = []
    for r in any_rules.rules:
        caught = F.filter("_codes", _matcher(r.include_pattern))
        exprs.append(F.coalesce(F.array_size(caught), F.lit(0)).alias(f"n{r.rule_id}"))
    for r in taxonomy.rules:
        caught = F.filter("_first", _equals(r.rule_id))
        exprs.append(F.coalesce(F.array_size(caught), F.lit(0)).alias(f"n{r.rule_id}"))
    hits = staged.select(*exprs)
    all_rules = list(any_rules.rules) + list(taxonomy.rules)
    totals = hits.agg(
        *[F.sum(f"n{r.rule_id}").cast("bigint").alias(f"e{r.rule_id}") for r in all_rules],
        *[F.count_if(F.col(f"n{r.rule_id}") > 0).alias(f"r{r.rule_id}") for r in all_rules],
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(r.rule_id).cast("bigint").alias("rule_id"),
                    F.lit(r.sector).alias("sector"),
                    F.lit(r.group_no).cast("int").alias("group_no"),
                    F.coalesce(F.col(f"r{r.rule_id}"), F.lit(0)).cast("bigint").alias("n_records"),
                    F.coalesce(F.col(f"e{r.rule_id}"), F.lit(0)).cast("bigint").alias("n_entries"),
                )
                for r in all_rules
            ]
        )
    )
    return totals.select(rows.alias("r")).select("r.*")
