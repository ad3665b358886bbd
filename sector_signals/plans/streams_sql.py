"""DuckDB reference SQL for the final tables of the queries in ``streams``, computed as one batch over all input."""

from sector_signals.plans import feed_sql, registry_sql, search_sql, signals_sql
from sector_signals.plans import sql_parts as sql

STREAM_NEWS_REFRESH = f"""
SELECT sector_id, coalesce(n, 0) AS stored, count30, avg90, momentum, trend, coalesce(seqs, []) AS feed_seqs
FROM ({feed_sql.SECTOR_MOMENTUM})
LEFT JOIN (SELECT sector_id, count(*) AS n FROM ({feed_sql.SECTOR_ARTICLES}) GROUP BY ALL) USING (sector_id)
LEFT JOIN (SELECT sector_id, list(seq ORDER BY rank) AS seqs
  FROM ({feed_sql.LATEST_FEED}) GROUP BY ALL) USING (sector_id)"""

COUNT_CHANGE_LOG = f"""
SELECT 1 AS delivery, sector_id, date, tipo, count(*) AS added, 0::BIGINT AS retracted, count(*) AS articles
FROM ({feed_sql.RELEVANT_ARTICLES}) GROUP BY sector_id, date, tipo"""

STREAM_STRUCTURE_REFRESH = f"""
SELECT sector_id, (SELECT max(data) FROM establishments) AS data, (SELECT max(data) FROM companies) AS company_data,
  ativas, aberturas12m, baixas12m, capital_medio, share_me, share_epp, share_demais
FROM ({registry_sql.SECTOR_STRUCTURE})"""

STREAM_LABEL_JOIN = f"""
WITH hits AS (
  SELECT page_id, pos, h.sector_id, {sql.strip("title")} AS title, {sql.to_utc("fetched_at")} AS fetched_at
  FROM ({search_sql.PAGE_HITS}) h JOIN article_pages USING (page_id)
)
SELECT page_id, h.pos, h.sector_id, batch_id, coalesce(relevante, true) AS relevante, coalesce(tipo, 'Tese') AS tipo,
  coalesce(defaulted, true) AS defaulted
FROM hits h LEFT JOIN ({search_sql.CALLED_LABELS}) l ON l.sector_id = h.sector_id AND l.title = h.title
  AND called_at BETWEEN fetched_at AND fetched_at + INTERVAL 24 HOURS
WHERE h.title <> '' QUALIFY row_number() OVER (PARTITION BY page_id, h.pos ORDER BY called_at, batch_id, l.pos) = 1"""

STREAM_DAILY_COUNTS = f"""
WITH days AS MATERIALIZED (
  SELECT sector_id, seen_ts::DATE AS date, count(*) AS headlines, count(DISTINCT nullif(domain, '')) AS outlets
  FROM ({feed_sql.MATCHED_HEADLINES}) GROUP BY ALL
)
SELECT sector_id, d.date, d.headlines, sum(w.headlines)::BIGINT AS headlines_7d, d.outlets
FROM days d JOIN days w USING (sector_id) WHERE d.date - w.date BETWEEN 0 AND 6 GROUP BY ALL"""

STREAM_COMPANY_EPISODES = f"""
WITH gaps AS (
  SELECT *, seen_ts >= lag(seen_ts) OVER (PARTITION BY cnpj_basico ORDER BY seen_ts, seq) + INTERVAL 72 HOURS AS opens
  FROM (SELECT DISTINCT cnpj_basico, seq, seen_ts FROM ({feed_sql.COMPANY_MENTIONS}) WHERE NOT ambiguous)
)
SELECT cnpj_basico, min(seen_ts) AS started, max(seen_ts) AS ended, count(*) AS headlines
FROM (SELECT *, {sql.count_if("opens")} OVER (PARTITION BY cnpj_basico ORDER BY seen_ts, seq) AS episode FROM gaps)
GROUP BY cnpj_basico, episode"""

STREAM_DEAL_ALERTS = f"""
WITH signals AS (SELECT * FROM ({signals_sql.COMPANY_NEWS}) WHERE tipo IN ('M&A', 'Captação', 'IPO', 'Distress'))
SELECT cnpj_basico, tipo, seq, seen_ts,
  place - 1 - coalesce(lag(place) OVER (PARTITION BY cnpj_basico, tipo ORDER BY place), 0) AS muted_before
FROM ({sql.throttle_events("signals", "cnpj_basico, tipo", "336 HOURS")})"""
