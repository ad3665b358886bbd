"""DuckDB reference SQL for the queries in ``signals``."""

from sector_signals.plans import sql_parts as sql
from sector_signals.plans.feed_sql import (
    COMPANY_MENTIONS,
    RELEVANT_ARTICLES,
    RULED_HEADLINES,
)
from sector_signals.plans.registry_sql import (
    COMPANY_STATES,
    LATEST_COMPANY_STATES,
    LATEST_ONCE,
    MEMBERS,
)
from sector_signals.plans.search_sql import REPLY_LABELS

COMPANY_NEWS = f"""
SELECT DISTINCT cnpj_basico, seq, seen_ts, seen_ts::DATE AS news_date, tipo
FROM ({COMPANY_MENTIONS}) JOIN ({RULED_HEADLINES}) USING (seq) WHERE relevante AND NOT ambiguous"""

DISTRESS_THEN_CLOSURE = f"""
WITH news AS (
  SELECT cnpj_basico, news_date, count(*) AS headlines FROM ({COMPANY_NEWS}) WHERE tipo = 'Distress' GROUP BY ALL
)
SELECT cnpj_basico, news_date, headlines, {sql.count_if("news_date - status_since BETWEEN 1 AND 90")} AS closed_before,
  {sql.count_if("status_since - news_date BETWEEN 1 AND 90")} AS closed_after,
  min(status_since) FILTER (status_since - news_date BETWEEN 1 AND 90) AS first_closure
FROM news LEFT JOIN (FROM ({LATEST_ONCE}) WHERE status = '8') USING (cnpj_basico) GROUP BY 1, 2, 3"""

FUNDING_CAPITAL_CHECK = f"""
WITH news AS (SELECT DISTINCT cnpj_basico, news_date FROM ({COMPANY_NEWS}) WHERE tipo = 'Captação'),
known AS (SELECT * FROM ({COMPANY_STATES}) WHERE capital IS NOT NULL)
SELECT n.*, b.data AS before_data, b.capital AS before_capital, a.data AS after_data, a.capital AS after_capital,
  a.capital > b.capital AS raised
FROM news n ASOF LEFT JOIN known b ON n.cnpj_basico = b.cnpj_basico AND n.news_date >= b.data
ASOF LEFT JOIN known a ON n.cnpj_basico = a.cnpj_basico AND n.news_date < a.data"""

NEWS_OPENINGS_CORRELATION = f"""
WITH news AS (SELECT sector_id, date_trunc('week', date)::DATE AS day, count(*) AS n
  FROM ({RELEVANT_ARTICLES}) GROUP BY ALL),
births AS (SELECT sector_id, date_trunc('week', opened)::DATE AS day, count(*) AS n FROM ({MEMBERS}) GROUP BY ALL),
paired AS (
  SELECT w.sector_id, lag_weeks, coalesce(news.n, 0) AS x, coalesce(births.n, 0) AS y
  FROM (SELECT sector_id, day, unnest([0, 1, 2, 3, 4]) AS lag_weeks
        FROM sectors, {sql.date_spine("2026-01-26", "2026-06-01", "7 DAYS")}) w
  LEFT JOIN news ON news.sector_id = w.sector_id AND news.day = w.day
  LEFT JOIN births ON births.sector_id = w.sector_id AND births.day = w.day + 7 * lag_weeks
)
SELECT sector_id, lag_weeks, sum(x)::BIGINT AS articles, sum(y)::BIGINT AS openings,
  CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM paired GROUP BY ALL"""

TARGET_SCREEN = f"""
WITH news AS (
  SELECT cnpj_basico, {sql.count_if(sql.age_between("news_date", 1, 30))} AS news30,
    {sql.count_if(sql.age_between("news_date", 31, 120))} AS news_prior
  FROM ({COMPANY_NEWS}) WHERE {sql.age_between("news_date", 1, 120)} GROUP BY ALL
)
SELECT sector_id, cnpj_basico, ativas, news30, news_prior, size, capital,
  row_number() OVER (PARTITION BY sector_id ORDER BY news30 DESC, ativas DESC, cnpj_basico) AS rank
FROM (SELECT sector_id, cnpj_basico, count(*) AS ativas FROM ({MEMBERS}) WHERE status = '2' GROUP BY ALL)
JOIN news USING (cnpj_basico) LEFT JOIN ({LATEST_COMPANY_STATES}) USING (cnpj_basico)"""

_FORM = f"regexp_replace(array_to_string({sql.tokenize('strip_accents(name)')}, ' '), ' (s a|ltda)$', '')"

# DuckDB computes Levenshtein distance on bytes, so this misses single-character edits to non-ASCII characters.
COMPANY_NAME_LINKING = f"""
WITH written AS MATERIALIZED (
  SELECT {_FORM} AS form, count(*) AS mentions FROM (SELECT unnest(empresas) AS name FROM ({REPLY_LABELS})) GROUP BY ALL
), listed AS MATERIALIZED (SELECT DISTINCT {_FORM} AS listing, cnpj_basico FROM company_names),
nearest AS (
  SELECT form, cnpj_basico, levenshtein(form, listing)::INT AS distance FROM written, listed
  WHERE listing <> '' AND distance <= (length(form) >= 6)::INT QUALIFY distance = min(distance) OVER (PARTITION BY form)
)
SELECT form AS name, mentions, distance, count(DISTINCT cnpj_basico) AS candidates,
  CASE WHEN count(DISTINCT cnpj_basico) = 1 THEN min(cnpj_basico) END AS cnpj_basico
FROM written LEFT JOIN nearest USING (form) WHERE form <> '' GROUP BY form, mentions, distance"""

MERGER_OVERLAP = f"""
WITH mergers AS MATERIALIZED (FROM ({COMPANY_NEWS}) WHERE tipo = 'M&A'), pairs AS (
  SELECT a.cnpj_basico AS cnpj_a, b.cnpj_basico AS cnpj_b, count(*) AS headlines, min(a.seen_ts) AS first_seen
  FROM mergers a JOIN mergers b ON a.seq = b.seq AND a.cnpj_basico < b.cnpj_basico GROUP BY ALL
), placed AS (
  SELECT sector_id, code, unnest([coalesce(uf, ''), 'all']) AS uf, cnpj_basico FROM ({MEMBERS}) WHERE status = '2'
), shares AS MATERIALIZED (
  SELECT *, n / sum(n) OVER (PARTITION BY sector_id, code, uf) AS part
  FROM (SELECT *, count(*) AS n FROM placed GROUP BY ALL)
)
SELECT cnpj_a, cnpj_b, a.sector_id, a.code, a.uf, headlines, first_seen, a.n AS ativas_a, b.n AS ativas_b,
  a.part + b.part AS combined_share, 2 * a.part * b.part AS hhi_delta
FROM pairs JOIN shares a ON a.cnpj_basico = cnpj_a
JOIN shares b ON b.cnpj_basico = cnpj_b AND b.sector_id = a.sector_id AND b.code = a.code AND b.uf = a.uf"""

ACTIVITY_CODE_SUGGESTIONS = f"""
WITH codes AS MATERIALIZED (
  SELECT DISTINCT cnpj_basico, activity AS code FROM ({LATEST_ONCE})
  WHERE status = '2' AND regexp_full_match(cnae_fiscal_principal, '[0-9]{{1,7}}')
), in_news AS MATERIALIZED (
  SELECT DISTINCT sector_id, cnpj_basico, code
  FROM ({COMPANY_MENTIONS}) JOIN (SELECT sector_id, seq FROM ({RELEVANT_ARTICLES})) USING (seq)
  JOIN codes USING (cnpj_basico) WHERE NOT ambiguous
)
SELECT sector_id, code, news_firms, all_firms, news_firms / sector_firms AS share,
  share / (all_firms / (SELECT count(DISTINCT cnpj_basico) FROM codes)) AS lift,
  EXISTS (FROM prefix_rules r WHERE r.sector_id = n.sector_id AND starts_with(n.code, r.prefix)) AS mapped
FROM (SELECT sector_id, code, count(*) AS news_firms FROM in_news GROUP BY ALL) n
JOIN (SELECT code, count(*) AS all_firms FROM codes GROUP BY ALL) USING (code)
JOIN (SELECT sector_id, count(DISTINCT cnpj_basico) AS sector_firms FROM in_news GROUP BY ALL) USING (sector_id)"""
