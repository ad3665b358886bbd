"""DuckDB reference SQL for the queries in ``steps``. The remaining three are defined in ``registry_sql``."""

from sector_signals.plans import archive_sql, feed_sql, registry_sql
from sector_signals.plans import sql_parts as sql

SLICE_HORIZON = f"""
SELECT seq, seen_ts, floor((epoch(seen_ts) - epoch({sql.HORIZON_START})) / 604800)::INT AS slice
FROM ({feed_sql.DELIVERIES}) WHERE {sql.IN_HORIZON}"""

CLEAN_ARTICLES = f"""
SELECT seq, seendate, {sql.strip("title")} AS title, coalesce(domain, '') AS source, coalesce(url, '') AS url
FROM raw_articles WHERE {sql.strip("title")} <> '' AND seendate <> ''"""

DATE_ARTICLES = f"""
SELECT seq, seendate, coalesce(({sql.parse_seendate("seendate")})::DATE, {sql.TODAY}) AS date,
  {sql.parse_seendate("seendate")} IS NULL AS date_imputed
FROM ({CLEAN_ARTICLES})"""

FINGERPRINT_ARTICLES = f"SELECT seq, {sql.fingerprint('title', 'seendate')} AS fingerprint FROM ({CLEAN_ARTICLES})"

KEEP_RELEVANT = f"SELECT sector_id, seq, date, tipo FROM ({feed_sql.RELEVANT_ARTICLES})"

DAILY_COUNTS = (
    f"SELECT sector_id, date, count(*) AS n FROM ({KEEP_RELEVANT}) GROUP BY ALL"
)

MONTHLY_COUNTS = f"SELECT sector_id, {sql.month('date')} AS month, count(*) AS n FROM ({KEEP_RELEVANT}) GROUP BY ALL"

MONTHLY_SERIES = f"""
SELECT sector_id, month, {sql.MONTH_LABELS}[month(month)] AS mes, coalesce(n, 0) AS n
FROM (SELECT sector_id, day AS month FROM sectors, {sql.date_spine("2026-02-01", "2026-07-01", "1 MONTH")})
LEFT JOIN ({MONTHLY_COUNTS}) USING (sector_id, month)"""

EVENT_MIX = f"SELECT sector_id, tipo, count(*) AS n FROM ({KEEP_RELEVANT}) GROUP BY ALL"

WINDOW_COUNTS = f"""
SELECT sector_id, {sql.count_if(sql.age_between("date", 1, 30))} AS count30,
  {sql.count_if(sql.age_between("date", 31, 120))} AS prior90
FROM sectors LEFT JOIN ({KEEP_RELEVANT}) USING (sector_id) GROUP BY sector_id"""

SECTOR_NEWS = f"""
WITH series AS (SELECT sector_id, list(n ORDER BY month) AS serie FROM ({MONTHLY_SERIES}) GROUP BY ALL),
mixes AS (SELECT sector_id, list(tipo || ':' || n ORDER BY tipo) AS mix FROM ({EVENT_MIX}) GROUP BY ALL),
feeds AS (
  SELECT sector_id, list(title ORDER BY rank) AS titles, flatten(list(empresas ORDER BY rank)) AS named
  FROM ({feed_sql.LATEST_FEED}) GROUP BY ALL
)
SELECT sector_id, count30, avg90, momentum, trend, serie, coalesce(mix, []) AS eventos,
  coalesce(titles, []) AS feed_titles, coalesce(named, []) AS feed_companies
FROM ({feed_sql.SECTOR_MOMENTUM}) JOIN series USING (sector_id)
LEFT JOIN mixes USING (sector_id) LEFT JOIN feeds USING (sector_id)"""

SCAN_GKG = f"""
SELECT partition_date AS date, source_common_name AS source, document_identifier AS url,
  v2_themes, v2_persons, v2_organizations
FROM gkg WHERE partition_date {archive_sql.HORIZON_DAYS}"""

LATEST_SNAPSHOT = f"""
SELECT establishment_id, cnpj_basico, data, activity, status, opened, status_since FROM ({registry_sql.LATEST_ROWS})"""

MAP_SIZE_CLASS = f"""
SELECT cnpj_basico, data, lower(porte) AS porte, {sql.size_class()} AS size, {sql.parse_capital()} AS capital
FROM companies"""

FILTER_BY_PREFIX = f"""
SELECT establishment_id, activity FROM ({LATEST_SNAPSHOT})
WHERE EXISTS (FROM prefix_rules WHERE starts_with(activity, prefix))"""

_BUCKETED = (
    f"SELECT * FROM ({LATEST_SNAPSHOT}) JOIN ({registry_sql.BUCKETS}) USING (activity)"
)

BUCKET_BY_PREFIX = f"SELECT establishment_id, sector_id, code, label FROM ({_BUCKETED})"

JOIN_COMPANIES = f"""
SELECT cnpj_basico, sector_id, branches, lower(porte) AS porte, count(*) AS company_rows,
  count({sql.parse_capital()}) AS capital_rows, sum({sql.parse_capital()}) AS capital_sum
FROM (SELECT cnpj_basico, sector_id, count(*) AS branches FROM ({_BUCKETED}) WHERE status = '2' GROUP BY ALL)
JOIN ({registry_sql.LATEST_COMPANIES}) USING (cnpj_basico) GROUP BY ALL"""

SECTOR_TOTALS = f"""
SELECT sector_id, ativas, aberturas12m, baixas12m, aberturas12m - baixas12m AS net12m
FROM ({registry_sql.SECTOR_STRUCTURE})"""
