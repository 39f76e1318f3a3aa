"""Ready-made jobs over a data folder holding the five patent tables.

Every function here takes ``(spark, tables_dir)``, reads the tables it needs
from ``tables_dir`` and returns a DataFrame.  Most return lazy plans; the
whole-run jobs (sector runs, reports, exports) write their outputs under a
fresh folder of the session's work folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patfrac.functions.rules import RuleSet
from patfrac.functions.text import category_slug
from patfrac.operators import collaboration, coverage_gap
from patfrac.operators import counts as C
from patfrac.operators import deliveries
from patfrac.operators import diagnostics as D
from patfrac.operators import editions, families, ipc_tree, rule_index
from patfrac.operators import inventors as I
from patfrac.operators import keys as K
from patfrac.operators import outcomes
from patfrac.operators import report as R
from patfrac.operators import selection as S
from patfrac.operators import versions as V
from patfrac.plans.report_run import SHIPPED_REPORT_CONFIG, build_report
from patfrac.plans.sector_run import SectorResult, record_frame, run_sector, run_sectors, run_sizes
from patfrac.session import new_run_dir
from patfrac.sources import delimited
from patfrac.sources.sinks import read_by_category, read_counts, stage_parquet, write_csv
from patfrac.sources.sql_selection import bundled_sql, sql_selection, taxonomy_sql
from patfrac.sources.tables import Tables, table_path

BIOTECH = "biotech"
ICT = "ict"
ICT_CATEGORY = "ict_category"
RECENT_START = 2010
EDITION_YEARS = range(2020, 2026)


class _Ctx:
    """Tables of one folder plus the compiled rule sets (collected once per job)."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.t = Tables(spark, tables_dir)
        self.tables_dir = tables_dir
        self._rules: dict[str, RuleSet] = {}

    def rules(self, sector: str) -> RuleSet:
        if sector not in self._rules:
            self._rules[sector] = RuleSet.from_table(self.t.ipc_rules, sector)
        return self._rules[sector]

    @property
    def pubs(self) -> DataFrame:
        return self.t.publications

    def clean_inventors(self) -> DataFrame:
        return I.clean_inventors(I.as_text_fields(self.t.inventor_records))

    def biotech_selection(self, pubs: DataFrame | None = None) -> DataFrame:
        return S.select_by_rules(self.pubs if pubs is None else pubs, self.rules(BIOTECH))

    def ict_selection(self, pubs: DataFrame | None = None) -> DataFrame:
        return S.select_by_taxonomy(self.pubs if pubs is None else pubs, self.rules(ICT))

    def biotech_keys(self, pubs: DataFrame | None = None) -> DataFrame:
        return K.build_keys(self.biotech_selection(pubs))

    def ict_keys(self, pubs: DataFrame | None = None) -> DataFrame:
        return K.build_keys(self.ict_selection(pubs), ("filing_date", ICT_CATEGORY))

    def biotech_matched(self, pubs: DataFrame | None = None) -> DataFrame:
        return C.matched_rows(self.clean_inventors(), self.biotech_keys(pubs))

    def ict_matched(self, pubs: DataFrame | None = None) -> DataFrame:
        return C.matched_rows(self.clean_inventors(), self.ict_keys(pubs), ("filing_date", ICT_CATEGORY))

    def biotech_counts(self) -> DataFrame:
        return self.counts_of(self.biotech_keys())

    def counts_of(self, keys: DataFrame) -> DataFrame:
        return C.fractional_counts(C.matched_shares(self.clean_inventors(), keys))

    def ict_category_counts(self) -> DataFrame:
        """Overall (category null) and per-category ICT counts."""
        keys = self.ict_keys()
        return C.category_counts(C.matched_shares(self.clean_inventors(), keys, ("filing_date", ICT_CATEGORY)), ICT_CATEGORY)

    def inputs(self) -> dict:
        names = ("publications", "inventor_records", "ipc_rules")
        return {n: table_path(self.tables_dir, n) for n in names}


# -- selection ----------------------------------------------------------------


def wo_publications(spark, tables_dir):
    return S.wo_publications(_Ctx(spark, tables_dir).pubs)


def biotech_code_filter(spark, tables_dir):
    ctx = _Ctx(spark, tables_dir)
    return S.code_filter(ctx.pubs, ctx.rules(BIOTECH))


def publication_code_counts(spark, tables_dir):
    ctx = _Ctx(spark, tables_dir)
    return S.publication_code_counts(ctx.pubs, ctx.rules(BIOTECH))


def inventor_country_rows(spark, tables_dir):
    return S.inventor_country_rows(_Ctx(spark, tables_dir).pubs)


def biotech_selection(spark, tables_dir):
    return _Ctx(spark, tables_dir).biotech_selection()


def ict_selection(spark, tables_dir):
    return _Ctx(spark, tables_dir).ict_selection()


def publication_ict_category(spark, tables_dir):
    ctx = _Ctx(spark, tables_dir)
    return S.publication_category(ctx.pubs, ctx.rules(ICT))


def ipc_code_classes(spark, tables_dir):
    ctx = _Ctx(spark, tables_dir)
    return S.ipc_code_classes(ctx.pubs, ctx.rules(ICT), ctx.rules(BIOTECH))


def rule_hit_counts(spark, tables_dir):
    ctx = _Ctx(spark, tables_dir)
    return S.rule_hit_counts(ctx.pubs, ctx.rules(BIOTECH), ctx.rules(ICT))


def ict_rule_overlaps(spark, tables_dir):
    """Which ICT rules catch codes that an earlier rule already takes, for anyone reordering them."""
    ctx = _Ctx(spark, tables_dir)
    entries = S.filter_office(ctx.pubs).select(F.explode(S.ipc_codes()).alias("code"))
    return rule_index.rule_overlaps(entries, ctx.t.ipc_rules.where(F.col("sector") == ICT))


def category_slugs(spark, tables_dir):
    rules = _Ctx(spark, tables_dir).t.ipc_rules.where(F.col("sector") == ICT)
    return rules.select(
        F.col("group_no").cast("int").alias("group_no"),
        category_slug(F.col("group_no").cast("string")).alias("number_slug"),
        category_slug(F.col("group_name")).alias("name_slug"),
    )


# -- keys ---------------------------------------------------------------------


def publication_number_keys(spark, tables_dir):
    return K.publication_number_keys(_Ctx(spark, tables_dir).pubs)


def publication_key_rejects(spark, tables_dir):
    return K.publication_key_rejects(_Ctx(spark, tables_dir).pubs)


def biotech_key_table(spark, tables_dir):
    return _Ctx(spark, tables_dir).biotech_keys()


def ict_key_table(spark, tables_dir):
    return _Ctx(spark, tables_dir).ict_keys()


def key_collisions(spark, tables_dir):
    return K.key_collisions(_Ctx(spark, tables_dir).biotech_selection())


def filing_years(spark, tables_dir):
    return K.filing_years(_Ctx(spark, tables_dir).biotech_keys())


def sector_overlap_keys(spark, tables_dir):
    ctx = _Ctx(spark, tables_dir)
    return K.sector_overlap_keys(ctx.biotech_keys(), ctx.ict_keys())


# -- inventor records -----------------------------------------------------------


def inventor_rows_clean(spark, tables_dir):
    return _Ctx(spark, tables_dir).clean_inventors()


def inventor_rows_rejected(spark, tables_dir):
    return I.inventor_rows_rejected(_Ctx(spark, tables_dir).t.inventor_records)


def repeated_inventor_rows(spark, tables_dir):
    return I.repeated_inventor_rows(_Ctx(spark, tables_dir).t.inventor_records)


def inventor_orphan_keys(spark, tables_dir):
    ctx = _Ctx(spark, tables_dir)
    return I.inventor_orphan_keys(ctx.clean_inventors(), K.publication_number_keys(ctx.pubs))


def inventor_file_load(spark, tables_dir):
    """Typed rows of the delivered inventor files, with rejects quarantined and both written."""
    ctx = _Ctx(spark, tables_dir)
    out = new_run_dir(spark, "inventor_file_load")
    classified = stage_parquet(delimited.classify_inventor_lines(ctx.t.inventor_lines), f"{out}/classified")
    stage_parquet(delimited.inventor_line_rejects(classified), f"{out}/rejects")
    return stage_parquet(delimited.inventor_file_rows(classified), f"{out}/rows")


def inventor_line_rejects(spark, tables_dir):
    lines = _Ctx(spark, tables_dir).t.inventor_lines
    return delimited.inventor_line_rejects(delimited.classify_inventor_lines(lines))


def _supplement_rows(ctx: _Ctx) -> DataFrame:
    return I.supplement_inventor_rows(
        delimited.inventor_file_rows(delimited.classify_inventor_lines(ctx.t.inventor_lines))
    )


def inventor_source_merge(spark, tables_dir):
    """Upsert the typed supplement rows into the main inventor table, by application.

    The main table and the supplement are staged first, so the merge reads
    each once (the supplement feeds both the replaced ids and the new rows).
    """
    ctx = _Ctx(spark, tables_dir)
    out = new_run_dir(spark, "inventor_source_merge")
    main = stage_parquet(I.main_inventor_rows(ctx.t.inventor_records), f"{out}/v0")
    supplement = stage_parquet(_supplement_rows(ctx), f"{out}/supplement")
    return stage_parquet(I.merge_inventor_sources(main, supplement), f"{out}/v1")


def inventor_redelivery_changes(spark, tables_dir):
    """What each repeated delivery of an inventor file adds, removes or changes, for review before it is merged."""
    lines = _Ctx(spark, tables_dir).t.inventor_deliveries
    classified = delimited.classify_inventor_lines(lines, by=delimited.DELIVERY)
    rows = delimited.inventor_file_rows(classified, delimited.DELIVERY)
    return deliveries.redelivery_changes(rows, lines)


def merged_inventor_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main inventor records with the delivered files merged in (supplements replace by application).

    The parsed supplement is staged once, since the merge reads it twice.
    """
    ctx = _Ctx(spark, tables_dir)
    supplement = stage_parquet(_supplement_rows(ctx), f"{new_run_dir(spark, 'merged_inventors')}/supplement")
    return I.merge_inventor_sources(I.main_inventor_rows(ctx.t.inventor_records), supplement)


def merged_source_biotech_counts(spark, tables_dir):
    """Biotech counts over the inventor table after the delivered files are merged in."""
    ctx = _Ctx(spark, tables_dir)
    clean = I.clean_typed_inventors(merged_inventor_table(spark, tables_dir))
    return C.fractional_counts(C.matched_shares(clean, ctx.biotech_keys()))


# -- linking and counting -----------------------------------------------------


def biotech_matched_rows(spark, tables_dir):
    return _Ctx(spark, tables_dir).biotech_matched()


def ict_matched_rows(spark, tables_dir):
    return _Ctx(spark, tables_dir).ict_matched()


def biotech_countable_rows(spark, tables_dir):
    return C.countable_rows(_Ctx(spark, tables_dir).biotech_matched())


def run_biotech(spark: SparkSession, tables_dir: str, job: str = "biotech_run") -> SectorResult:
    """The whole biotech run, outputs written under a fresh run folder."""
    ctx = _Ctx(spark, tables_dir)
    return run_sector(
        spark,
        BIOTECH,
        ctx.biotech_selection(),
        ctx.t.inventor_records,
        new_run_dir(spark, job),
        inputs=ctx.inputs(),
    )


def run_ict(spark: SparkSession, tables_dir: str, job: str = "ict_run") -> SectorResult:
    ctx = _Ctx(spark, tables_dir)
    return run_sector(
        spark,
        ICT,
        ctx.ict_selection(),
        ctx.t.inventor_records,
        new_run_dir(spark, job),
        category_col=ICT_CATEGORY,
        inputs=ctx.inputs(),
    )


def biotech_inventor_counts(spark, tables_dir):
    return run_biotech(spark, tables_dir).counts


def ict_inventor_counts(spark, tables_dir):
    return run_ict(spark, tables_dir).category_counts


def ict_category_counts(spark, tables_dir):
    cc = _Ctx(spark, tables_dir).ict_category_counts()
    return cc.where(F.col("category").isNotNull()).select(
        F.col("category").alias(ICT_CATEGORY), "inventor_country", "filing_year", "fractional_patents"
    )


def ict_category_outputs(spark, tables_dir):
    """The ICT run's per-category outputs, read back from the folders it wrote."""
    res = run_ict(spark, tables_dir, job="ict_category_outputs")
    written = read_by_category(spark, f"{res.out_dir}/counts_by_category")
    return written.select("category", "category_slug", "inventor_country", "filing_year", "fractional_patents")


def biotech_counts_ordered(spark, tables_dir):
    return C.order_counts(_Ctx(spark, tables_dir).biotech_counts())


def ipc_tree_counts(spark, tables_dir):
    """Fractional counts for every class of the IPC tree, from sections down to single codes."""
    ctx = _Ctx(spark, tables_dir)
    return ipc_tree.tree_counts(ipc_tree.patent_shares(ctx.pubs, ctx.clean_inventors()), ipc_tree.patent_nodes(ctx.pubs))


def year_window_counts(spark, tables_dir):
    s = SHIPPED_REPORT_CONFIG
    return C.year_window(_Ctx(spark, tables_dir).biotech_counts(), s["start"], s["end"])


def counts_reload(spark, tables_dir):
    """Write the biotech counts as delimited text, then read them back for reporting."""
    out = new_run_dir(spark, "counts_reload")
    write_csv(_Ctx(spark, tables_dir).biotech_counts(), f"{out}/counts")
    return read_counts(spark, f"{out}/counts")


def application_share_totals(spark, tables_dir):
    return C.application_share_totals(_Ctx(spark, tables_dir).biotech_matched())


def approx_patents_by_country_year(spark, tables_dir):
    return C.approx_patents_by_country_year(C.countable_rows(_Ctx(spark, tables_dir).biotech_matched()))


def approx_team_size_quantiles(spark, tables_dir):
    return C.approx_team_size_quantiles(_Ctx(spark, tables_dir).biotech_matched())


def sector_yearly_totals(spark, tables_dir):
    ctx = _Ctx(spark, tables_dir)
    ict_overall = ctx.ict_category_counts().where(F.col("category").isNull())
    return C.sector_yearly_totals({BIOTECH: ctx.biotech_counts(), ICT: ict_overall})


# -- reports --------------------------------------------------------------------


def _groups(ctx: _Ctx):
    return R.load_country_groups(ctx.t.country_groups)


def country_year_matrix(spark, tables_dir):
    return R.country_year_matrix(_Ctx(spark, tables_dir).biotech_counts())


def country_group_series(spark, tables_dir):
    ctx = _Ctx(spark, tables_dir)
    return R.group_series(ctx.biotech_counts(), _groups(ctx), start=1980).select(
        "filing_year", "country_group", "group_order", "fractional_patents"
    )


def country_group_shares(spark, tables_dir):
    ctx = _Ctx(spark, tables_dir)
    return R.group_series(ctx.biotech_counts(), _groups(ctx), start=1980).select(
        "filing_year", "country_group", "share"
    )


def country_ranking(spark, tables_dir):
    return R.country_ranking(_Ctx(spark, tables_dir).biotech_counts(), RECENT_START)


def selected_country_series(spark, tables_dir):
    return R.selected_country_series(_Ctx(spark, tables_dir).biotech_counts())


def ict_category_selected_series(spark, tables_dir):
    """The CN, US, JP and UK yearly series side by side, for every ICT category."""
    return R.selected_country_series(ict_category_counts(spark, tables_dir), by=(ICT_CATEGORY,))


def revealed_technological_advantage(spark, tables_dir):
    """Biotech specialisation of each inventor country per filing year, against all PCT patents."""
    ctx = _Ctx(spark, tables_dir)
    all_keys = K.build_keys(S.select_all_pct(ctx.pubs))
    all_counts = ctx.counts_of(all_keys)
    return R.specialisation_index(ctx.biotech_counts(), all_counts)


def top_countries_per_year(spark, tables_dir):
    return R.top_countries_per_year(_Ctx(spark, tables_dir).biotech_counts(), 5)


def ict_category_group_series(spark, tables_dir):
    ctx = _Ctx(spark, tables_dir)
    cat = ict_category_counts(spark, tables_dir)
    return R.group_series(cat, _groups(ctx), start=1980, by=(ICT_CATEGORY,)).select(
        ICT_CATEGORY, "filing_year", "country_group", "fractional_patents", "share"
    )


def ict_category_ranking(spark, tables_dir):
    return R.category_ranking(ict_category_counts(spark, tables_dir), RECENT_START).select(
        ICT_CATEGORY, "country", "fractional_all", "fractional_recent", "rank"
    )


def ict_top_category_per_country(spark, tables_dir):
    return R.top_category_per_country(ict_category_counts(spark, tables_dir))


def sector_report(spark, tables_dir):
    """Biotech run, then the report job over the counts it saved."""
    ctx = _Ctx(spark, tables_dir)
    res = run_biotech(spark, tables_dir, job="sector_report")
    rep = build_report(
        spark, f"{res.out_dir}/counts", ctx.t.country_groups, f"{res.out_dir}/report", SHIPPED_REPORT_CONFIG
    )
    return spark.read.parquet(f"{rep.out_dir}/group_table").select(
        "filing_year", "country_group", "fractional_patents", "share"
    )


def ict_sector_report(spark, tables_dir):
    """ICT run, its overall counts saved, then the report job under an ICT report folder."""
    ctx = _Ctx(spark, tables_dir)
    res = run_ict(spark, tables_dir, job="ict_sector_report")
    rep = build_report(
        spark, f"{res.out_dir}/counts", ctx.t.country_groups, f"{res.out_dir}/report_ict", SHIPPED_REPORT_CONFIG
    )
    return spark.read.parquet(f"{rep.out_dir}/group_table").select(
        "filing_year", "country_group", "fractional_patents", "share"
    )


# -- diagnostics -------------------------------------------------------------------


def key_match_flags(spark, tables_dir):
    ctx = _Ctx(spark, tables_dir)
    keys = ctx.biotech_keys()
    return D.key_match_flags(keys, ctx.clean_inventors())


def match_coverage(spark, tables_dir):
    return D.match_coverage(key_match_flags(spark, tables_dir))


def latest_coverage_years(spark, tables_dir):
    return D.latest_years(match_coverage(spark, tables_dir), 10)


def match_coverage_report(spark, tables_dir):
    return D.latest_years(match_coverage(spark, tables_dir), 15)


def ict_match_coverage(spark, tables_dir):
    ctx = _Ctx(spark, tables_dir)
    keys = ctx.ict_keys()
    flags = D.key_match_flags(keys, ctx.clean_inventors(), carry=("filing_date", ICT_CATEGORY))
    return D.match_coverage(flags, by=(ICT_CATEGORY,))


def unmatched_keys(spark, tables_dir):
    ctx = _Ctx(spark, tables_dir)
    return D.unmatched_keys(ctx.biotech_keys(), ctx.clean_inventors())


def biotech_counts_gap_filled(spark, tables_dir):
    """Biotech counts where patents without inventor records are split among the inventors their publication names."""
    ctx = _Ctx(spark, tables_dir)
    clean = ctx.clean_inventors()
    keys = K.build_keys(ctx.biotech_selection(), ("publication_number", "filing_date"))
    unmatched = keys.join(clean.select("pct_nbr").distinct(), "pct_nbr", "left_anti")
    return coverage_gap.gap_filled_counts(ctx.counts_of(keys), coverage_gap.filled_shares(unmatched, ctx.pubs))


def unmatched_key_candidates(spark, tables_dir):
    """Inventor keys that differ by at most one character from a biotech key without inventor records."""
    ctx = _Ctx(spark, tables_dir)
    clean = ctx.clean_inventors()
    near = coverage_gap.near_miss_keys(D.unmatched_keys(ctx.biotech_keys(), clean), clean.select(F.col("pct_nbr").alias("inventor_key")))
    rows = clean.groupBy(F.col("pct_nbr").alias("inventor_key")).agg(F.count(F.lit(1)).alias("n_rows"))
    claimed = K.publication_number_keys(ctx.pubs).where("valid").select(F.col("pct_nbr").alias("inventor_key"), F.lit(False).alias("orphan")).distinct()
    known = near.join(rows, "inventor_key").join(claimed, "inventor_key", "left")
    return known.select("pct_nbr", "inventor_key", "edits", "n_rows", F.coalesce("orphan", F.lit(True)).alias("orphan"))


def biotech_country_collaboration(spark, tables_dir):
    """How many biotech patents each pair of countries invented together, per filing year."""
    ctx = _Ctx(spark, tables_dir)
    return collaboration.country_pairs(C.countable_rows(C.matched_shares(ctx.clean_inventors(), ctx.biotech_keys())))


def inventor_country_row_counts(spark, tables_dir):
    return D.country_row_counts(_Ctx(spark, tables_dir).biotech_matched())


def match_audit_export(spark, tables_dir):
    """The audit of the biotech run, written as delimited text and returned."""
    ctx = _Ctx(spark, tables_dir)
    out = new_run_dir(spark, "match_audit_export")
    keys = stage_parquet(ctx.biotech_keys(), f"{out}/keys")
    matched = stage_parquet(C.matched_rows(ctx.clean_inventors(), keys), f"{out}/matched")
    audit = D.match_audit(keys, matched)
    write_csv(audit, f"{out}/audit")
    return audit


def run_record(spark, tables_dir):
    """Run both sectors and return one record row per sector."""
    rows = []
    for runner in (run_biotech, run_ict):
        res = runner(spark, tables_dir, job="run_record")
        r = res.record.first()
        rows.append((r.sector, r.n_pct_unique, r.n_inventor_rows_kept, r.run_utc))
    return record_frame(spark, rows)


def sector_run_sizes(spark, tables_dir):
    """Per sector: selection rows, keys, matched keys, matched rows, count rows of a whole run."""
    biotech = run_biotech(spark, tables_dir, job="sector_run_sizes")
    ict = run_ict(spark, tables_dir, job="sector_run_sizes")
    return run_sizes(biotech).unionByName(run_sizes(ict))


def two_sector_counts(spark, tables_dir):
    ctx = _Ctx(spark, tables_dir)
    return run_sectors(
        spark, ctx.pubs, ctx.t.inventor_records, ctx.t.ipc_rules, new_run_dir(spark, "two_sector_counts")
    )


def _any_rule_args(rules: RuleSet) -> dict[str, str]:
    """Arguments of the bundled any-rule SQL."""
    if any(r.exclude_pattern for r in rules.rules):
        raise ValueError("the bundled selection SQL takes include patterns only")
    pattern = "|".join(f"(?:{r.include_pattern})" for r in rules.rules)
    return {"office": S.PCT_OFFICE, "code_pattern": pattern}


def configured_sector_runs(spark, tables_dir):
    """Biotech, ICT and ICT over the delivered inventor files, each defined by a SQL text, in one job."""
    ctx = _Ctx(spark, tables_dir)
    out = new_run_dir(spark, "configured_sector_runs")
    text, args = taxonomy_sql(ctx.rules(ICT), ICT_CATEGORY, "ict_group", S.PCT_OFFICE)
    ict = {"selection": "sql", "sql": text, "sql_args": args, "category_column": "ict_group", "key_order": ["publication_number", "filing_date", ICT_CATEGORY]}
    sectors = {
        BIOTECH: {"selection": "sql", "sql": bundled_sql("any_rule_selection"), "sql_args": _any_rule_args(ctx.rules(BIOTECH))},
        ICT: ict,
        "ict_supplement": {**ict, "inventor_source": "supplement"},
    }
    files = stage_parquet(delimited.inventor_file_rows(delimited.classify_inventor_lines(ctx.t.inventor_lines)), f"{out}/supplement")
    sources = {"main": ctx.t.inventor_records, "supplement": files}
    counts = run_sectors(spark, ctx.pubs, sources, ctx.t.ipc_rules, out, sectors)
    slug = F.when(F.col("category").isNotNull(), category_slug("category"))
    return counts.select("sector", "category", slug.alias("category_slug"), "inventor_country", "filing_year", "fractional_patents")


def sql_sector_selection(spark, tables_dir):
    """The bundled any-rule SQL, run as the biotech selection, fed to a sector run."""
    ctx = _Ctx(spark, tables_dir)
    sel = sql_selection(
        spark,
        bundled_sql("any_rule_selection"),
        {"publications": ctx.pubs},
        args=_any_rule_args(ctx.rules(BIOTECH)),
        required=("publication_number", "filing_date"),
    )
    res = run_sector(spark, "sql_selection", sel, ctx.t.inventor_records, new_run_dir(spark, "sql_sector_selection"))
    return res.counts


# -- versions and corrections ----------------------------------------------------


def publication_versions_merge(spark, tables_dir):
    """Upsert the whole feed into an empty current table and return the table."""
    pubs = _Ctx(spark, tables_dir).pubs
    out = new_run_dir(spark, "publication_versions_merge")
    empty = pubs.limit(0)
    return stage_parquet(V.upsert_latest(empty, pubs), f"{out}/current")


def publication_version_changes(spark, tables_dir):
    return V.version_changes(_Ctx(spark, tables_dir).pubs)


def arrival_lateness(spark, tables_dir):
    return V.arrival_lateness(_Ctx(spark, tables_dir).pubs)


def biotech_region_counts(spark, tables_dir):
    ctx = _Ctx(spark, tables_dir)
    clean = I.clean_inventors(I.as_text_fields(ctx.t.inventor_records, [*I.INVENTOR_TEXT_COLUMNS, "reg_code"]), keep=["reg_code"])
    return C.region_counts(clean, ctx.biotech_keys())


def pct_family_office_entries(spark, tables_dir):
    return families.office_entries(_Ctx(spark, tables_dir).pubs)


def biotech_counts_current(spark, tables_dir):
    """Biotech counts over the latest version of each publication number.

    Only the columns the selection reads are carried into the version choice
    (versions tied on arrival time are copies), so text columns never shuffle.
    """
    ctx = _Ctx(spark, tables_dir)
    current = V.latest_versions(ctx.pubs.select(*S.WO_COLUMNS, "country_code"))
    return ctx.counts_of(ctx.biotech_keys(current))


def biotech_count_editions(spark, tables_dir):
    """Biotech counts as they stood at the end of each year, beside those of the year before."""
    ctx = _Ctx(spark, tables_dir)
    keys = editions.edition_keys(ctx.pubs, ctx.rules(BIOTECH), EDITION_YEARS)
    return editions.count_editions(keys, ctx.clean_inventors(), EDITION_YEARS)


def publication_run_outcomes(spark, tables_dir):
    """Per sector and publication, whether it was counted or where it dropped out of the run."""
    ctx = _Ctx(spark, tables_dir)
    clean = ctx.clean_inventors()
    in_biotech = ctx.rules(BIOTECH).array_match_count(S.ipc_codes()) > 0
    in_ict = S.primary_category(ctx.rules(ICT)).isNotNull()
    found = {
        BIOTECH: outcomes.publication_outcomes(ctx.pubs, in_biotech, ctx.biotech_selection(), clean),
        ICT: outcomes.publication_outcomes(ctx.pubs, in_ict, ctx.ict_selection(), clean, ICT_CATEGORY),
    }
    biotech, ict = (rows.select(F.lit(sector).alias("sector"), "*") for sector, rows in found.items())
    return biotech.unionByName(ict)
