"""Expected results of the catalog jobs, stated in SQL (DuckDB dialect) for tests.

Each constant states, over the five tables registered as views under their own
names, what the catalog job of the same name returns.  The statements are
written independently of the Spark code: rules are matched by joining code
entries to the rules table (not by compiled alternations), keys are
deduplicated with ``DISTINCT ON``, and shares are parsed with a cast.
"""

from __future__ import annotations

# Text values that stand for "missing" in inventor files.
_MISSING = (
    "('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"
)
_DECIMAL = r"'^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"


def _share(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL OR {col} IN {_MISSING} THEN NULL "
        f"WHEN regexp_matches({col}, {_DECIMAL}) "
        f"THEN TRY_CAST(regexp_replace({col}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
    )


def _keyed(src: str) -> str:
    """Subquery adding century_fixed, stripped and pct_nbr to the rows of ``src``."""
    return f"""(
  SELECT *, CASE WHEN length(stripped) = 11 THEN substr(stripped, 1, 6) || '0' || substr(stripped, 7)
                 ELSE stripped END AS pct_nbr
  FROM (
    SELECT *, CASE WHEN strpos(replace(century_fixed, '-', ''), 'A') > 0
                   THEN substr(replace(century_fixed, '-', ''), 1, strpos(replace(century_fixed, '-', ''), 'A') - 1)
                   ELSE replace(century_fixed, '-', '') END AS stripped
    FROM (
      SELECT *, CASE WHEN starts_with(publication_number, 'WO-0') THEN 'WO-20' || substr(publication_number, 4)
                     WHEN starts_with(publication_number, 'WO-7') OR starts_with(publication_number, 'WO-8')
                          OR starts_with(publication_number, 'WO-9') THEN 'WO-19' || substr(publication_number, 4)
                     ELSE publication_number END AS century_fixed
      FROM {src})))"""


def _year_strict(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches(substr(CAST({col} AS VARCHAR), 1, 4), '^[0-9]{{4}}$') "
        f"THEN CAST(substr(CAST({col} AS VARCHAR), 1, 4) AS INTEGER) END"
    )


def _year_lenient(col: str) -> str:
    return f"TRY_CAST(substr(CAST({col} AS VARCHAR), 1, 4) AS INTEGER)"


def _rule_ok(code: str, r: str = "r") -> str:
    return (
        f"regexp_matches({code}, {r}.include_pattern) "
        f"AND ({r}.exclude_pattern IS NULL OR NOT regexp_matches({code}, {r}.exclude_pattern))"
    )


def _base(pubs: str = "publications") -> str:
    """CTEs shared by the sector statements, over publication rows ``pubs``."""
    return f"""
wo AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, * FROM {pubs} WHERE country_code = 'WO'
),
entries AS MATERIALIZED (
  SELECT row_number() OVER () AS eid, rid, code
  FROM (SELECT rid, unnest(list_transform(ipc, lambda x: x.code)) AS code FROM wo)
  WHERE code IS NOT NULL
),
bio_hits AS (
  SELECT e.rid, count(*) AS n FROM entries e
  WHERE EXISTS (SELECT 1 FROM ipc_rules r WHERE r.sector = 'biotech' AND {_rule_ok('e.code')})
  GROUP BY e.rid
),
code_group AS (
  SELECT code, arg_min(r.group_no, r.precedence) AS grp
  FROM (SELECT DISTINCT code FROM entries) c JOIN ipc_rules r ON r.sector = 'ict' AND {_rule_ok('c.code')}
  GROUP BY code
),
ict_cat AS (
  SELECT e.rid, min(g.grp) AS ict_category FROM entries e JOIN code_group g USING (code) GROUP BY e.rid
),
bio_selection AS (
  SELECT w.publication_number, w.application_number, w.pct_number, w.filing_date,
         unnest(list_distinct(list_transform(w.inventor_harmonized, lambda x: x.country_code))) AS inventor_country,
         CAST(coalesce(len(list_distinct(list_transform(w.ipc, lambda x: x.code))), 0) AS BIGINT) AS total_ipc_count,
         CAST(h.n AS BIGINT) AS matched_ipc_count
  FROM wo w JOIN bio_hits h USING (rid)
),
ict_selection AS (
  SELECT w.publication_number, w.filing_date, CAST(c.ict_category AS INTEGER) AS ict_category
  FROM wo w JOIN ict_cat c USING (rid)
),
bio_keys AS (
  SELECT DISTINCT ON (pct_nbr) pct_nbr, filing_date
  FROM {_keyed('bio_selection')}
  WHERE pct_nbr IS NOT NULL AND length(pct_nbr) >= 10 AND filing_date IS NOT NULL
  ORDER BY pct_nbr, publication_number, filing_date
),
ict_keys AS (
  SELECT DISTINCT ON (pct_nbr) pct_nbr, filing_date, ict_category
  FROM {_keyed('ict_selection')}
  WHERE pct_nbr IS NOT NULL AND length(pct_nbr) >= 10 AND filing_date IS NOT NULL
  ORDER BY pct_nbr, publication_number, filing_date, ict_category
),
clean AS (
  SELECT pct_nbr, ctry_code, {_share('inv_share')} AS inv_share
  FROM inventor_records
  WHERE pct_nbr IS NOT NULL AND pct_nbr NOT IN {_MISSING}
    AND ctry_code IS NOT NULL AND ctry_code NOT IN {_MISSING}
),
bio_matched AS (
  SELECT c.pct_nbr, c.ctry_code, c.inv_share, k.filing_date FROM clean c JOIN bio_keys k USING (pct_nbr)
),
ict_matched AS (
  SELECT c.pct_nbr, c.ctry_code, c.inv_share, k.filing_date, k.ict_category
  FROM clean c JOIN ict_keys k USING (pct_nbr)
),
bio_countable AS (
  SELECT pct_nbr, ctry_code, inv_share, {_year_strict('filing_date')} AS filing_year FROM bio_matched
  WHERE ctry_code IS NOT NULL AND inv_share > 0 AND {_year_strict('filing_date')} IS NOT NULL
),
ict_countable AS (
  SELECT pct_nbr, ctry_code, inv_share, ict_category, {_year_strict('filing_date')} AS filing_year
  FROM ict_matched
  WHERE ctry_code IS NOT NULL AND inv_share > 0 AND {_year_strict('filing_date')} IS NOT NULL
),
bio_counts AS (
  SELECT ctry_code AS inventor_country, filing_year, sum(inv_share) AS fractional_patents
  FROM bio_countable GROUP BY ctry_code, filing_year
),
ict_cat_counts AS (
  SELECT ict_category, ctry_code AS inventor_country, filing_year, sum(inv_share) AS fractional_patents
  FROM ict_countable GROUP BY ict_category, ctry_code, filing_year
),
ict_all_counts AS (
  SELECT CAST(NULL AS INTEGER) AS category, ctry_code AS inventor_country, filing_year,
         sum(inv_share) AS fractional_patents
  FROM ict_countable GROUP BY ctry_code, filing_year
  UNION ALL
  SELECT ict_category AS category, inventor_country, filing_year, fractional_patents FROM ict_cat_counts
),
bio_flags AS (
  SELECT k.pct_nbr, k.filing_date,
         EXISTS (SELECT 1 FROM bio_matched m WHERE m.pct_nbr = k.pct_nbr) AS matched
  FROM bio_keys k
),
bio_coverage AS (
  SELECT {_year_lenient('filing_date')} AS filing_year,
         count(*) FILTER (WHERE NOT matched) AS unmatched, count(*) FILTER (WHERE matched) AS matched
  FROM bio_flags GROUP BY 1
)"""


def _with(body: str, pubs: str = "publications", extra: str = "") -> str:
    """A full statement: the shared CTEs, then ``extra`` CTEs, then ``body``."""
    more = f",\n{extra.strip()}" if extra.strip() else ""
    return f"WITH {_base(pubs)}{more}\n{body}"


def _group_series(counts: str, start: int | None, end: int | None, by: str | None = None) -> str:
    """CTEs ending in ``series_shares``: group series and shares over the CTE ``counts``."""
    window = ["TRUE"]
    if start is not None:
        window.append(f"filing_year >= {start}")
    if end:
        window.append(f"filing_year <= {end}")
    k = f"{by}, " if by else ""
    on = f"a.{by} = b.{by} AND " if by else ""
    return f"""
win AS (SELECT * FROM {counts} WHERE {' AND '.join(window)}),
cells AS (SELECT DISTINCT {k}filing_year FROM win),
grp AS (SELECT DISTINCT group_name, group_order FROM country_groups),
gsum AS (
  SELECT {k}filing_year, g.group_name, sum(fractional_patents) AS v
  FROM win JOIN country_groups g ON win.inventor_country = g.country_code
  GROUP BY ALL
),
gvals AS (
  SELECT {k.replace(by + ', ', 'a.' + by + ', ') if by else ''}a.filing_year, grp.group_name AS country_group,
         grp.group_order, coalesce(b.v, 0.0) AS fractional_patents
  FROM cells a CROSS JOIN grp
  LEFT JOIN gsum b ON {on}a.filing_year = b.filing_year AND grp.group_name = b.group_name
),
totals AS (SELECT {k}filing_year, sum(fractional_patents) AS total FROM win GROUP BY ALL),
gtotals AS (SELECT {k}filing_year, sum(fractional_patents) AS gt FROM gvals GROUP BY ALL),
rest AS (
  SELECT {k.replace(by + ', ', 'a.' + by + ', ') if by else ''}a.filing_year, 'Rest of World' AS country_group,
         (SELECT max(group_order) FROM country_groups) + 1 AS group_order,
         greatest(a.total - b.gt, 0.0) AS fractional_patents
  FROM totals a JOIN gtotals b ON {on}a.filing_year = b.filing_year
),
series AS (SELECT * FROM gvals UNION ALL SELECT * FROM rest),
series_shares AS (
  SELECT *, CASE WHEN sum(fractional_patents) OVER (PARTITION BY {k}filing_year) = 0 THEN 0.0
                 ELSE fractional_patents / sum(fractional_patents) OVER (PARTITION BY {k}filing_year) END AS share
  FROM series
)"""

WO_PUBLICATIONS_SQL = """
SELECT publication_number, application_number, pct_number, filing_date, ipc, inventor_harmonized, ingested_at
FROM publications WHERE country_code = 'WO'"""

BIOTECH_CODE_FILTER_SQL = _with(
    "SELECT w.publication_number, w.ingested_at FROM wo w WHERE w.rid IN (SELECT rid FROM bio_hits)"
)

PUBLICATION_CODE_COUNTS_SQL = _with("""
SELECT w.publication_number, w.ingested_at,
       CAST(coalesce(len(list_distinct(list_transform(w.ipc, lambda x: x.code))), 0) AS BIGINT) AS total_ipc_count,
       CAST(coalesce(h.n, 0) AS BIGINT) AS matched_ipc_count
FROM wo w LEFT JOIN bio_hits h USING (rid)""")

INVENTOR_COUNTRY_ROWS_SQL = """
SELECT publication_number, ingested_at,
       unnest(list_distinct(list_transform(inventor_harmonized, lambda x: x.country_code))) AS inventor_country
FROM publications WHERE country_code = 'WO'"""

BIOTECH_SELECTION_SQL = _with("SELECT * FROM bio_selection")
ICT_SELECTION_SQL = _with("SELECT * FROM ict_selection")

PUBLICATION_ICT_CATEGORY_SQL = _with("""
SELECT w.publication_number, w.ingested_at, CAST(c.ict_category AS INTEGER) AS ict_category
FROM wo w LEFT JOIN ict_cat c USING (rid)""")

IPC_CODE_CLASSES_SQL = """
WITH codes AS (
  SELECT DISTINCT code FROM (SELECT unnest(list_transform(ipc, lambda x: x.code)) AS code FROM publications)
  WHERE code IS NOT NULL
)
SELECT c.code,
       (SELECT CAST(arg_min(r.group_no, r.precedence) AS INTEGER) FROM ipc_rules r
        WHERE r.sector = 'ict' AND regexp_matches(c.code, r.include_pattern)
          AND (r.exclude_pattern IS NULL OR NOT regexp_matches(c.code, r.exclude_pattern))) AS ict_group,
       EXISTS (SELECT 1 FROM ipc_rules r WHERE r.sector = 'biotech'
               AND regexp_matches(c.code, r.include_pattern)) AS biotech
FROM codes c"""

RULE_HIT_COUNTS_SQL = _with(
    'SELECT r.rule_id, r.sector, r.group_no,\n       CAST(count(DISTINCT c.rid) AS BIGINT) AS n_records, CAST(count(c.eid) AS BIGINT) AS n_entries\nFROM ipc_rules r LEFT JOIN caught c USING (rule_id)\nGROUP BY r.rule_id, r.sector, r.group_no',
    extra="\ncaught AS (\n  SELECT r.rule_id, e.rid, e.eid FROM entries e JOIN ipc_rules r\n    ON r.sector = 'biotech' AND regexp_matches(e.code, r.include_pattern)\n  UNION ALL\n  SELECT arg_min(r.rule_id, r.precedence) AS rule_id, e.rid, e.eid FROM entries e JOIN ipc_rules r\n    ON r.sector = 'ict' AND regexp_matches(e.code, r.include_pattern)\n       AND (r.exclude_pattern IS NULL OR NOT regexp_matches(e.code, r.exclude_pattern))\n  GROUP BY e.rid, e.eid\n)",
)

CATEGORY_SLUGS_SQL = r"""
SELECT group_no,
       coalesce(nullif(lower(trim(regexp_replace(CAST(group_no AS VARCHAR), '[^\p{L}\p{Nd}]+', '_', 'g'), '_')), ''), 'category') AS number_slug,
       coalesce(nullif(lower(trim(regexp_replace(group_name, '[^\p{L}\p{Nd}]+', '_', 'g'), '_')), ''), 'category') AS name_slug
FROM ipc_rules WHERE sector = 'ict'"""

PUBLICATION_NUMBER_KEYS_SQL = f"""
SELECT publication_number, ingested_at, century_fixed, stripped, pct_nbr,
       coalesce(length(pct_nbr) >= 10, false) AS valid
FROM {_keyed("(SELECT * FROM publications WHERE country_code = 'WO')")}"""

PUBLICATION_KEY_REJECTS_SQL = f"""
SELECT * FROM (
  SELECT publication_number, ingested_at, pct_nbr,
         CASE WHEN pct_nbr IS NULL THEN 'no_key' WHEN length(pct_nbr) < 10 THEN 'short_key'
              WHEN filing_date IS NULL THEN 'no_filing_date' END AS reason
  FROM {_keyed("(SELECT * FROM publications WHERE country_code = 'WO')")})
WHERE reason IS NOT NULL"""

BIOTECH_KEY_TABLE_SQL = _with("SELECT * FROM bio_keys")
ICT_KEY_TABLE_SQL = _with("SELECT * FROM ict_keys")

KEY_COLLISIONS_SQL = _with(
    """
SELECT v.pct_nbr, count(DISTINCT v.publication_number) AS n_publication_numbers,
       count(DISTINCT v.filing_date) AS n_filing_dates,
       arg_min(v.publication_number, (v.publication_number, v.filing_date)) AS kept_publication_number,
       arg_min(v.filing_date, (v.publication_number, v.filing_date)) AS kept_filing_date
FROM valid v GROUP BY v.pct_nbr
HAVING count(DISTINCT v.publication_number) > 1 OR count(DISTINCT v.filing_date) > 1""",
    extra=f"""
valid AS (
  SELECT * FROM {_keyed('bio_selection')}
  WHERE pct_nbr IS NOT NULL AND length(pct_nbr) >= 10 AND filing_date IS NOT NULL
)""",
)

FILING_YEARS_SQL = _with(f"""
SELECT pct_nbr, filing_date, {_year_strict('filing_date')} AS year_strict,
       {_year_lenient('filing_date')} AS year_lenient
FROM bio_keys""")

SECTOR_OVERLAP_KEYS_SQL = _with("""
SELECT b.pct_nbr, b.filing_date AS biotech_filing_date, i.filing_date AS ict_filing_date, i.ict_category
FROM bio_keys b JOIN ict_keys i USING (pct_nbr)""")

INVENTOR_ROWS_CLEAN_SQL = f"""
SELECT pct_nbr, ctry_code, {_share('inv_share')} AS inv_share
FROM inventor_records
WHERE pct_nbr IS NOT NULL AND pct_nbr NOT IN {_MISSING} AND ctry_code IS NOT NULL AND ctry_code NOT IN {_MISSING}"""

INVENTOR_ROWS_REJECTED_SQL = f"""
SELECT * FROM (
  SELECT appln_id, pct_nbr, ctry_code, inv_share,
         CASE WHEN pct_nbr IS NULL OR pct_nbr IN {_MISSING} THEN 'missing_key'
              WHEN ctry_code IS NULL OR ctry_code IN {_MISSING} THEN 'missing_country'
              WHEN ({_share('inv_share')}) IS NULL THEN 'bad_share'
              WHEN ({_share('inv_share')}) <= 0 THEN 'non_positive_share' END AS reason
  FROM inventor_records)
WHERE reason IS NOT NULL"""

REPEATED_INVENTOR_ROWS_SQL = """
SELECT appln_id, pct_nbr, reg_code, ctry_code, reg_share, inv_share, count(*) AS n_copies
FROM inventor_records GROUP BY ALL HAVING count(*) > 1"""

INVENTOR_ORPHAN_KEYS_SQL = _with(
    """
SELECT pct_nbr, count(*) AS n_rows FROM clean
WHERE pct_nbr NOT IN (SELECT pct_nbr FROM pub_keys)
GROUP BY pct_nbr""",
    extra=f"""
pub_keys AS (
  SELECT DISTINCT pct_nbr FROM {_keyed("(SELECT * FROM publications WHERE country_code = 'WO')")}
  WHERE length(pct_nbr) >= 10
)""",
)

BIOTECH_MATCHED_ROWS_SQL = _with("SELECT * FROM bio_matched")
ICT_MATCHED_ROWS_SQL = _with("SELECT * FROM ict_matched")
BIOTECH_COUNTABLE_ROWS_SQL = _with("SELECT pct_nbr, ctry_code, inv_share, filing_year FROM bio_countable")
BIOTECH_INVENTOR_COUNTS_SQL = _with("SELECT * FROM bio_counts")
ICT_INVENTOR_COUNTS_SQL = _with("SELECT * FROM ict_all_counts")
ICT_CATEGORY_COUNTS_SQL = _with("SELECT * FROM ict_cat_counts")
ICT_CATEGORY_OUTPUTS_SQL = _with("""
SELECT ict_category AS category, CAST(ict_category AS VARCHAR) AS category_slug,
       inventor_country, filing_year, fractional_patents
FROM ict_cat_counts""")
BIOTECH_COUNTS_ORDERED_SQL = _with(
    "SELECT * FROM bio_counts ORDER BY filing_year, fractional_patents DESC, inventor_country"
)
YEAR_WINDOW_COUNTS_SQL = _with("SELECT * FROM bio_counts WHERE filing_year BETWEEN 1985 AND 2023")
COUNTS_RELOAD_SQL = BIOTECH_INVENTOR_COUNTS_SQL
BIOTECH_COUNTS_CURRENT_SQL = _with(
    "SELECT * FROM bio_counts",
    pubs="(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
    "(PARTITION BY publication_number ORDER BY ingested_at DESC) AS rn FROM publications) WHERE rn = 1)",
)

APPLICATION_SHARE_TOTALS_SQL = _with("""
SELECT pct_nbr, count(*) AS n_rows,
       count(*) FILTER (WHERE ctry_code IS NOT NULL AND inv_share > 0) AS n_countable,
       coalesce(sum(inv_share) FILTER (WHERE ctry_code IS NOT NULL AND inv_share > 0), 0.0) AS share_sum
FROM bio_matched GROUP BY pct_nbr""")

SECTOR_YEARLY_TOTALS_SQL = _with("""
SELECT 'biotech' AS sector, filing_year, sum(fractional_patents) AS fractional_patents,
       count(DISTINCT inventor_country) AS n_countries
FROM bio_counts GROUP BY filing_year
UNION ALL
SELECT 'ict' AS sector, filing_year, sum(fractional_patents), count(DISTINCT inventor_country)
FROM ict_all_counts WHERE category IS NULL GROUP BY filing_year""")

COUNTRY_YEAR_MATRIX_SQL = _with("""
SELECT y.filing_year, c.inventor_country, coalesce(b.fractional_patents, 0.0) AS fractional_patents
FROM (SELECT DISTINCT filing_year FROM bio_counts) y
CROSS JOIN (SELECT DISTINCT inventor_country FROM bio_counts) c
LEFT JOIN bio_counts b ON b.filing_year = y.filing_year AND b.inventor_country = c.inventor_country""")

COUNTRY_GROUP_SERIES_SQL = _with(
    "SELECT filing_year, country_group, CAST(group_order AS INTEGER) AS group_order, fractional_patents FROM series_shares",
    extra=_group_series("bio_counts", 1980, None, None),
)

COUNTRY_GROUP_SHARES_SQL = _with(
    "SELECT filing_year, country_group, share FROM series_shares",
    extra=_group_series("bio_counts", 1980, None, None),
)

SECTOR_REPORT_SQL = _with(
    "SELECT filing_year, country_group, fractional_patents, share FROM series_shares",
    extra=_group_series("bio_counts", 1985, 2023, None),
)

ICT_SECTOR_REPORT_SQL = _with(
    "SELECT filing_year, country_group, fractional_patents, share FROM series_shares",
    extra="ict_overall AS (SELECT inventor_country, filing_year, fractional_patents FROM ict_all_counts "
    "WHERE category IS NULL),\n" + _group_series("ict_overall", 1985, 2023),
)

ICT_CATEGORY_GROUP_SERIES_SQL = _with(
    "SELECT ict_category, filing_year, country_group, fractional_patents, share FROM series_shares",
    extra=_group_series("ict_cat_counts", 1980, None, 'ict_category'),
)

COUNTRY_RANKING_SQL = _with("""
SELECT inventor_country AS country, sum(fractional_patents) AS fractional_all,
       coalesce(sum(fractional_patents) FILTER (WHERE filing_year >= 2010), 0.0) AS fractional_recent,
       (SELECT min(filing_year) FROM bio_counts) AS first_year,
       (SELECT max(filing_year) FROM bio_counts) AS last_year
FROM bio_counts GROUP BY inventor_country
ORDER BY fractional_all DESC, country""")

SELECTED_COUNTRY_SERIES_SQL = _with("""
SELECT filing_year,
       coalesce(sum(fractional_patents) FILTER (WHERE inventor_country = 'CN'), 0.0) AS "CN",
       coalesce(sum(fractional_patents) FILTER (WHERE inventor_country = 'US'), 0.0) AS "US",
       coalesce(sum(fractional_patents) FILTER (WHERE inventor_country = 'JP'), 0.0) AS "JP",
       coalesce(sum(fractional_patents) FILTER (WHERE inventor_country = 'UK'), 0.0) AS "UK"
FROM bio_counts WHERE inventor_country IN ('CN', 'US', 'JP', 'UK') GROUP BY filing_year""")

ICT_CATEGORY_SELECTED_SERIES_SQL = _with("""
SELECT ict_category, filing_year,
       coalesce(sum(fractional_patents) FILTER (WHERE inventor_country = 'CN'), 0.0) AS "CN",
       coalesce(sum(fractional_patents) FILTER (WHERE inventor_country = 'US'), 0.0) AS "US",
       coalesce(sum(fractional_patents) FILTER (WHERE inventor_country = 'JP'), 0.0) AS "JP",
       coalesce(sum(fractional_patents) FILTER (WHERE inventor_country = 'UK'), 0.0) AS "UK"
FROM ict_cat_counts WHERE inventor_country IN ('CN', 'US', 'JP', 'UK') GROUP BY ict_category, filing_year""")

REVEALED_TECHNOLOGICAL_ADVANTAGE_SQL = _with(
    """
SELECT s.inventor_country, s.filing_year, s.fractional_patents AS sector_patents,
       a.fractional_patents AS all_patents,
       CASE WHEN a.fractional_patents > 0 THEN
         (s.fractional_patents / sum(s.fractional_patents) OVER (PARTITION BY s.filing_year))
         / (a.fractional_patents / a.year_total) END AS rta
FROM bio_counts s
LEFT JOIN (SELECT *, sum(fractional_patents) OVER (PARTITION BY filing_year) AS year_total FROM all_counts) a
  ON a.inventor_country = s.inventor_country AND a.filing_year = s.filing_year""",
    extra=f"""
all_selection AS (
  SELECT w.publication_number, w.filing_date,
         unnest(list_distinct(list_transform(w.inventor_harmonized, lambda x: x.country_code))) AS inventor_country
  FROM wo w
),
all_keys AS (
  SELECT DISTINCT ON (pct_nbr) pct_nbr, filing_date
  FROM {_keyed('all_selection')}
  WHERE pct_nbr IS NOT NULL AND length(pct_nbr) >= 10 AND filing_date IS NOT NULL
  ORDER BY pct_nbr, publication_number, filing_date
),
all_counts AS (
  SELECT c.ctry_code AS inventor_country, {_year_strict('k.filing_date')} AS filing_year,
         sum(c.inv_share) AS fractional_patents
  FROM clean c JOIN all_keys k USING (pct_nbr)
  WHERE c.inv_share > 0 AND {_year_strict('k.filing_date')} IS NOT NULL
  GROUP BY 1, 2
)""",
)

TOP_COUNTRIES_PER_YEAR_SQL = _with("""
SELECT filing_year, CAST(rank AS INTEGER) AS rank, inventor_country, fractional_patents FROM (
  SELECT *, row_number() OVER (PARTITION BY filing_year
                               ORDER BY round(fractional_patents, 9) DESC, inventor_country) AS rank
  FROM bio_counts)
WHERE rank <= 5""")

ICT_CATEGORY_RANKING_SQL = _with("""
SELECT ict_category, country, fractional_all, fractional_recent,
       CAST(row_number() OVER (PARTITION BY ict_category ORDER BY fractional_all DESC, country) AS INTEGER) AS rank
FROM (
  SELECT ict_category, inventor_country AS country, sum(fractional_patents) AS fractional_all,
         coalesce(sum(fractional_patents) FILTER (WHERE filing_year >= 2010), 0.0) AS fractional_recent
  FROM ict_cat_counts GROUP BY ALL)""")

ICT_TOP_CATEGORY_PER_COUNTRY_SQL = _with("""
SELECT inventor_country,
       CAST(arg_max(ict_category, (round(s, 9), -ict_category)) AS INTEGER) AS top_category,
       arg_max(s, (round(s, 9), -ict_category)) AS top_fractional,
       sum(s) AS total_fractional,
       arg_max(s, (round(s, 9), -ict_category)) / sum(s) AS top_share
FROM (SELECT inventor_country, ict_category, sum(fractional_patents) AS s FROM ict_cat_counts GROUP BY ALL)
GROUP BY inventor_country""")

KEY_MATCH_FLAGS_SQL = _with("SELECT * FROM bio_flags")
MATCH_COVERAGE_SQL = _with("SELECT * FROM bio_coverage")
LATEST_COVERAGE_YEARS_SQL = _with(
    "SELECT * FROM (SELECT * FROM bio_coverage ORDER BY filing_year DESC LIMIT 10) ORDER BY filing_year"
)
MATCH_COVERAGE_REPORT_SQL = _with(
    "SELECT * FROM (SELECT * FROM bio_coverage ORDER BY filing_year DESC LIMIT 15) ORDER BY filing_year"
)

ICT_MATCH_COVERAGE_SQL = _with(f"""
SELECT k.ict_category, {_year_lenient('k.filing_date')} AS filing_year,
       count(*) FILTER (WHERE m.pct_nbr IS NULL) AS unmatched,
       count(*) FILTER (WHERE m.pct_nbr IS NOT NULL) AS matched
FROM ict_keys k LEFT JOIN (SELECT DISTINCT pct_nbr FROM ict_matched) m USING (pct_nbr)
GROUP BY 1, 2""")

UNMATCHED_KEYS_SQL = _with("""
SELECT pct_nbr, filing_date FROM bio_keys WHERE pct_nbr NOT IN (SELECT pct_nbr FROM clean)""")

INVENTOR_COUNTRY_ROW_COUNTS_SQL = _with("""
SELECT ctry_code, count(*) AS n_rows FROM bio_matched GROUP BY ctry_code ORDER BY n_rows DESC, ctry_code""")

MATCH_AUDIT_EXPORT_SQL = _with(f"""
SELECT k.pct_nbr, k.filing_date, {_year_lenient('k.filing_date')} AS filing_year, m.ctry_code, m.inv_share,
       m.ctry_code IS NOT NULL AS matched
FROM bio_keys k LEFT JOIN bio_matched m USING (pct_nbr)""")

SECTOR_RUN_SIZES_SQL = _with("""
SELECT 'biotech' AS sector,
       (SELECT count(*) FROM bio_selection) AS n_selection_rows,
       (SELECT count(*) FROM bio_keys) AS n_keys,
       (SELECT count(DISTINCT pct_nbr) FROM bio_matched) AS n_keys_matched,
       (SELECT count(*) FROM bio_matched) AS n_matched_rows,
       (SELECT count(*) FROM bio_counts) AS n_count_rows
UNION ALL
SELECT 'ict', (SELECT count(*) FROM ict_selection), (SELECT count(*) FROM ict_keys),
       (SELECT count(DISTINCT pct_nbr) FROM ict_matched), (SELECT count(*) FROM ict_matched),
       (SELECT count(*) FROM ict_all_counts WHERE category IS NULL)""")

TWO_SECTOR_COUNTS_SQL = _with("""
SELECT 'biotech' AS sector, CAST(NULL AS INTEGER) AS category, inventor_country, filing_year, fractional_patents
FROM bio_counts
UNION ALL
SELECT 'ict', category, inventor_country, filing_year, fractional_patents FROM ict_all_counts""")

SQL_SECTOR_SELECTION_SQL = BIOTECH_INVENTOR_COUNTS_SQL

PUBLICATION_VERSIONS_MERGE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY publication_number ORDER BY ingested_at DESC) AS rn
  FROM publications)
WHERE rn = 1"""

PUBLICATION_VERSION_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM publications)
SELECT publication_number, count(*) AS n_versions,
       count(DISTINCT coalesce(CAST(filing_date AS VARCHAR), '<null>')) > 1 AS filing_date_changed,
       count(DISTINCT coalesce(CAST(ipc AS VARCHAR), '<null>')) > 1 AS ipc_changed,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM d GROUP BY publication_number HAVING count(*) >= 2"""

ARRIVAL_LATENESS_SQL = """
WITH r AS (
  SELECT CAST(substr(CAST(publication_date AS VARCHAR), 1, 4) AS INTEGER) AS publication_year,
         try_strptime(CAST(publication_date AS VARCHAR), '%Y%m%d') AS d, ingested_at
  FROM publications WHERE country_code = 'WO'
),
l AS (
  SELECT publication_year,
         CAST(floor((epoch_us(ingested_at) - epoch_us(CAST(d AS TIMESTAMP) AT TIME ZONE 'UTC')) / 86400000000.0) AS BIGINT) AS lag_days
  FROM r WHERE d IS NOT NULL
)
SELECT publication_year, count(*) AS n_records, max(lag_days) AS max_lag_days,
       count(*) FILTER (WHERE lag_days < 0) AS n_negative
FROM l GROUP BY publication_year"""

KEY_TABLE_UPSERT_SQL = _with(
    "SELECT * FROM bio_keys",
    pubs="(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
    "(PARTITION BY publication_number ORDER BY ingested_at DESC) AS rn FROM publications) WHERE rn = 1)",
)
STREAMING_BIOTECH_COUNTS_SQL = BIOTECH_COUNTS_CURRENT_SQL
STREAMING_ICT_COUNTS_SQL = _with(
    "SELECT * FROM ict_all_counts",
    pubs="(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
    "(PARTITION BY publication_number ORDER BY ingested_at DESC) AS rn FROM publications) WHERE rn = 1)",
)

PCT_FAMILY_OFFICE_ENTRIES_SQL = """
WITH f AS (
  SELECT family_id, min(CAST(substr(CAST(filing_date AS VARCHAR), 1, 4) AS INTEGER)) AS filing_year
  FROM publications
  WHERE country_code = 'WO' AND regexp_full_match(substr(CAST(filing_date AS VARCHAR), 1, 4), '[0-9]{4}')
  GROUP BY family_id
),
n AS (SELECT filing_year, count(*) AS n_families FROM f GROUP BY filing_year),
e AS (
  SELECT filing_year, country_code AS office, count(DISTINCT family_id) AS n_entered
  FROM f JOIN publications USING (family_id) WHERE country_code <> 'WO' GROUP BY ALL
)
SELECT filing_year, office, n_families, n_entered, n_entered / n_families AS entry_share
FROM e JOIN n USING (filing_year)"""

BIOTECH_REGION_COUNTS_SQL = _with(f"""
SELECT ctry_code AS inventor_country, region AS reg_code, filing_year, sum(share) AS fractional_patents,
       sum(share) / sum(sum(share)) OVER (PARTITION BY ctry_code, filing_year) AS country_share
FROM (
  SELECT ctry_code, CASE WHEN reg_code NOT IN {_MISSING} THEN reg_code END AS region,
         {_share('inv_share')} AS share, {_year_strict('filing_date')} AS filing_year
  FROM inventor_records JOIN bio_keys USING (pct_nbr)
  WHERE pct_nbr NOT IN {_MISSING} AND ctry_code NOT IN {_MISSING}
)
WHERE share > 0 AND filing_year IS NOT NULL
GROUP BY ctry_code, region, filing_year""")


def _edition(year: int) -> str:
    """Biotech counts over the versions that had arrived by the end of ``year``."""
    known = f"(SELECT * FROM publications WHERE ingested_at < TIMESTAMPTZ '{year + 1}-01-01 00:00:00+00')"
    current = (
        "(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY publication_number ORDER BY ingested_at DESC) AS rn FROM {known}) WHERE rn = 1)"
    )
    return f"SELECT {year} AS edition_year, * FROM ({_with('SELECT * FROM bio_counts', pubs=current)})"


BIOTECH_COUNT_EDITIONS_SQL = f"""
WITH editions AS MATERIALIZED ({' UNION ALL '.join(map(_edition, range(2020, 2026)))})
SELECT coalesce(e.edition_year, p.edition_year + 1) AS edition_year, coalesce(e.inventor_country, p.inventor_country) AS inventor_country,
       coalesce(e.filing_year, p.filing_year) AS filing_year, coalesce(e.fractional_patents, 0.0) AS fractional_patents,
       CASE WHEN coalesce(e.edition_year, p.edition_year + 1) > 2020 THEN coalesce(p.fractional_patents, 0.0) END AS previous_patents
FROM editions e FULL JOIN (SELECT * FROM editions WHERE edition_year < 2025) p
  ON e.edition_year = p.edition_year + 1 AND e.inventor_country = p.inventor_country AND e.filing_year = p.filing_year"""


BIOTECH_COUNTRY_COLLABORATION_SQL = _with("""
SELECT filing_year, a.ctry_code AS country_a, b.ctry_code AS country_b, count(*) AS n_joint,
       any_value(a.n) AS n_a, any_value(b.n) AS n_b
FROM sized a JOIN sized b USING (pct_nbr, filing_year)
WHERE encode(a.ctry_code) < encode(b.ctry_code)
GROUP BY filing_year, a.ctry_code, b.ctry_code""", extra="""
sized AS (
  SELECT *, count(*) OVER (PARTITION BY filing_year, ctry_code) AS n
  FROM (SELECT DISTINCT pct_nbr, filing_year, ctry_code FROM bio_countable)
)""")

BIOTECH_COUNTS_GAP_FILLED_SQL = _with("""
SELECT inventor_country, filing_year, sum(share) AS fractional_patents, sum(filled) AS filled_patents
FROM (
  SELECT inventor_country, filing_year, fractional_patents AS share, 0.0 AS filled FROM bio_counts
  UNION ALL
  SELECT unnest(countries), filing_year, 1.0 / len(countries), 1.0 / len(countries) FROM named WHERE filing_year IS NOT NULL
)
GROUP BY inventor_country, filing_year""", extra=f"""
survivors AS (
  SELECT DISTINCT ON (pct_nbr) pct_nbr, publication_number, filing_date
  FROM {_keyed('bio_selection')}
  WHERE pct_nbr IS NOT NULL AND length(pct_nbr) >= 10 AND filing_date IS NOT NULL
  ORDER BY pct_nbr, publication_number, filing_date
),
named AS (
  SELECT DISTINCT ON (pct_nbr) {_year_strict('s.filing_date')} AS filing_year,
         list_filter(list_transform(w.inventor_harmonized, lambda x: x.country_code),
                     lambda c: c IS NOT NULL AND c NOT IN {_MISSING}) AS countries
  FROM survivors s JOIN wo w USING (publication_number)
  WHERE pct_nbr NOT IN (SELECT pct_nbr FROM clean)
  ORDER BY pct_nbr, w.ingested_at DESC
)""")

UNMATCHED_KEY_CANDIDATES_SQL = _with(f"""
SELECT u.pct_nbr, c.pct_nbr AS inventor_key, CAST(levenshtein(u.t, c.t) AS INTEGER) AS edits, c.n_rows,
       c.pct_nbr NOT IN (SELECT pct_nbr FROM {_keyed('wo')} WHERE pct_nbr IS NOT NULL AND length(pct_nbr) >= 10) AS orphan
FROM missed u JOIN present c ON abs(length(u.t) - length(c.t)) <= 1 AND levenshtein(u.t, c.t) <= 1""", extra="""
present AS (SELECT pct_nbr, upper(trim(pct_nbr, ' ')) AS t, count(*) AS n_rows FROM clean GROUP BY pct_nbr),
missed AS (SELECT pct_nbr, upper(trim(pct_nbr, ' ')) AS t FROM bio_keys WHERE pct_nbr NOT IN (SELECT pct_nbr FROM clean))""")


ICT_RULE_OVERLAPS_SQL = _with(f"""
SELECT w.rule_id, s.rule_id AS shadowed_rule_id, count(DISTINCT s.code) AS n_codes, count(*) AS n_entries
FROM caught s JOIN caught w ON w.code = s.code AND w.place = 1 AND s.place > 1 JOIN entries e ON e.code = s.code
GROUP BY w.rule_id, s.rule_id""", extra=f"""
caught AS (
  SELECT code, rule_id, row_number() OVER (PARTITION BY code ORDER BY precedence) AS place
  FROM (SELECT DISTINCT code FROM entries) c JOIN ipc_rules r ON r.sector = 'ict' AND {_rule_ok('c.code')}
)""")

# Patents of the office with their countable shares, and the tree nodes they lie under.
_IPC_CODE = r"([A-H][0-9]{2}[A-Z])\s*0*([1-9][0-9]*)/([0-9]{2,6})"
_TREE = rf"""
all_keys AS (
  SELECT DISTINCT ON (pct_nbr) pct_nbr, filing_date FROM {_keyed('wo')}
  WHERE pct_nbr IS NOT NULL AND length(pct_nbr) >= 10 AND filing_date IS NOT NULL
  ORDER BY pct_nbr, publication_number, filing_date
),
all_shares AS (
  SELECT pct_nbr, ctry_code, inv_share, {_year_strict('filing_date')} AS filing_year FROM clean JOIN all_keys USING (pct_nbr)
  WHERE inv_share > 0 AND {_year_strict('filing_date')} IS NOT NULL
),
parts AS (
  SELECT DISTINCT pct_nbr, regexp_extract(code, '{_IPC_CODE}', ['sub', 'main', 'rest']) AS p
  FROM (SELECT pct_nbr, unnest(list_transform(ipc, lambda x: x.code)) AS code FROM {_keyed('wo')}
        WHERE pct_nbr IS NOT NULL AND length(pct_nbr) >= 10 AND filing_date IS NOT NULL)
  WHERE regexp_full_match(code, '{_IPC_CODE}') AND regexp_matches(code, '[A-Z]\s*[0-9]{{1,4}}/')
),
nodes AS (
  SELECT DISTINCT pct_nbr, unnest([1, 2, 3, 4, 5]) AS level,
         unnest([p.sub[1], p.sub[:3], p.sub, p.sub || p.main, p.sub || p.main || '/' || p.rest]) AS node
  FROM parts
)"""

IPC_TREE_COUNTS_SQL = _with("""
SELECT level, node, ctry_code AS inventor_country, filing_year, sum(inv_share) AS fractional_patents
FROM all_shares JOIN nodes USING (pct_nbr) GROUP BY ALL""", extra=_TREE)
