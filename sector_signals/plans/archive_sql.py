"""DuckDB reference SQL for the queries in ``archive``."""

from sector_signals.plans import sql_parts as sql
from sector_signals.plans.search_sql import LABELLED_ARTICLES, PAGE_HITS

HORIZON_DAYS = f"BETWEEN DATE '2026-01-21' AND {sql.TODAY}"

ARCHIVE_FALLBACK_EXTRACT = f"""
SELECT sector_id, partition_date AS date, source_common_name AS source, document_identifier AS url,
  v2_themes, v2_persons, v2_organizations
FROM gkg JOIN sectors ON list_contains(gkg_sources, source_common_name)
WHERE partition_date {HORIZON_DAYS}
  AND (contains(lower(v2_themes), theme_term) OR contains(lower(v2_organizations), org_term))"""

HISTORY_BACKFILL = f"""
WITH searched AS (
  SELECT sector_id, {sql.month("date")} AS month, count(*) AS n FROM ({LABELLED_ARTICLES}) WHERE relevante GROUP BY ALL
), archived AS (
  SELECT sector_id, {sql.month("date")} AS month, count(*) AS n
  FROM (SELECT sector_id, url, min(date) AS date FROM ({ARCHIVE_FALLBACK_EXTRACT}) WHERE url <> '' GROUP BY ALL)
  GROUP BY ALL
)
SELECT sector_id, month, coalesce(s.n, 0) AS search_articles,
  coalesce(s.n, a.n, 0) - coalesce(s.n, 0) AS archive_articles, coalesce(s.n, a.n, 0) AS articles,
  CASE WHEN s.n > 0 THEN 'search' WHEN a.n > 0 THEN 'archive' ELSE 'none' END AS origin
FROM (SELECT sector_id, day AS month FROM sectors, {sql.date_spine("2026-01-01", "2026-07-01", "1 MONTH")})
LEFT JOIN searched s USING (sector_id, month) LEFT JOIN archived a USING (sector_id, month)"""

ARCHIVE_COVERAGE = f"""
WITH searched AS (
  SELECT sector_id, url, min(seen_ts::DATE) AS day FROM ({PAGE_HITS})
  WHERE url <> '' AND seen_ts::DATE {HORIZON_DAYS} GROUP BY ALL
), archived AS (SELECT sector_id, url, min(date) AS day FROM ({ARCHIVE_FALLBACK_EXTRACT}) WHERE url <> '' GROUP BY ALL)
SELECT sector_id, {sql.month("least(s.day, a.day)")} AS month, count(s.day - a.day) AS in_both,
  {sql.count_if("a.day IS NULL")} AS search_only, {sql.count_if("s.day IS NULL")} AS archive_only,
  count(s.day - a.day) / nullif(count(s.day), 0) AS archive_recall
FROM searched s FULL JOIN archived a USING (sector_id, url) GROUP BY ALL"""

ARCHIVE_ENTITIES = f"""
WITH dated AS (
  SELECT *, document_identifier AS url, min(partition_date) OVER (PARTITION BY document_identifier) AS date
  FROM gkg WHERE document_identifier <> ''
), packed AS (
  SELECT url, date, unnest(['theme', 'person', 'organization']) AS kind,
    unnest([v2_themes, v2_persons, v2_organizations]) AS entries
  FROM dated
), unpacked AS (SELECT url, date, kind, unnest(string_split(entries, ';')) AS entry FROM packed)
SELECT url, kind, lower({sql.strip("regexp_replace(entry, ',[0-9]{1,9}$', '')")}) AS name, date,
  min(try_cast(regexp_extract(entry, ',([0-9]{{1,9}})$', 1) AS INT)) AS first_offset
FROM unpacked WHERE name <> '' GROUP BY ALL"""

THEME_MOMENTUM = f"""
SELECT *, EXISTS (FROM sectors WHERE contains(theme, theme_term)) AS covered
FROM (SELECT name AS theme, count(*) AS documents, {sql.momentum_aggs()}
      FROM ({ARCHIVE_ENTITIES}) WHERE kind = 'theme' GROUP BY name)"""

# Exact baselines for the estimates from theme_reach_approx and dominant_organizations_approx.
THEME_REACH = f"""
WITH named AS MATERIALIZED ({ARCHIVE_ENTITIES}),
themes AS (SELECT url, name AS theme, unnest([strftime(date, '%Y-%m'), 'all']) AS period
  FROM named WHERE kind = 'theme')
SELECT theme, period, count(DISTINCT url) AS documents,
  count(DISTINCT name) FILTER (kind = 'organization') AS organizations,
  count(DISTINCT name) FILTER (kind = 'person') AS persons
FROM themes JOIN named USING (url) GROUP BY ALL"""

MONTHLY_MENTIONS = f"""
SELECT *, (sum(mentions) OVER (PARTITION BY month))::BIGINT AS total
FROM (SELECT {sql.month("date")} AS month, name AS organization, count(*) AS mentions
      FROM ({ARCHIVE_ENTITIES}) WHERE kind = 'organization' GROUP BY ALL)"""

ORGANIZATION_PAIRS = f"""
WITH named AS MATERIALIZED (
  SELECT *, count(*) OVER (PARTITION BY name) AS documents FROM ({ARCHIVE_ENTITIES}) WHERE kind = 'organization'
)
SELECT a.name AS org_a, b.name AS org_b, count(*) AS shared, a.documents AS documents_a, b.documents AS documents_b,
  count(*) * (SELECT count(DISTINCT url) FROM named) / (a.documents * b.documents) AS lift, max(a.date) AS last_date
FROM named a JOIN named b ON a.url = b.url AND a.name < b.name
GROUP BY a.name, b.name, a.documents, b.documents HAVING count(*) >= 2"""

DISTRESS_EXPOSURE = f"""
WITH RECURSIVE ties AS MATERIALIZED (
  SELECT unnest([org_a, org_b]) AS a, unnest([org_b, org_a]) AS b FROM ({ORGANIZATION_PAIRS})
), distressed AS MATERIALIZED (
  SELECT DISTINCT unnest({sql.normalized_name_set("empresas")}) AS name FROM ({LABELLED_ARTICLES})
  WHERE relevante AND tipo = 'Distress' AND {sql.age_between("date", 1, 30)}
), reached(organization, hops, nearest) USING KEY (organization) AS (
  SELECT name, 0, name FROM distressed
  UNION ALL
  SELECT b, min(hops) + 1, min(nearest) FROM reached JOIN ties ON a = organization
  WHERE b NOT IN (SELECT organization FROM recurring.reached) GROUP BY b
)
SELECT organization, hops, nearest
FROM (SELECT DISTINCT a AS organization FROM ties) LEFT JOIN reached USING (organization)"""
