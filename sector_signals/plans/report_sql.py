"""The results of the queries in ``report``, stated in DuckDB SQL."""

from sector_signals.plans import sql_parts as sql
from sector_signals.plans.archive_sql import ARCHIVE_FALLBACK_EXTRACT
from sector_signals.plans.feed_sql import RELEVANT_ARTICLES
from sector_signals.plans.registry_sql import BUCKET_DEMOGRAPHY, SECTOR_STRUCTURE
from sector_signals.plans.search_sql import LABELLED_HITS

_READABLE = f"""
SELECT * FROM (
  SELECT version_id, {sql.try_parse_json("body")} AS report, {sql.json_list("report", "$.setores")} AS entries
  FROM report_versions
) WHERE len([1 FOR entry IN entries IF json_type(entry, '$.id') = 'VARCHAR']) = len(entries)"""

_ENTRIES = f"""
WITH listed AS (
  SELECT version_id, {sql.json_string("report", "$.meta.baseCNPJ")} AS base_cnpj, unnest(entries) AS entry,
    (generate_subscripts(entries, 1) - 1)::INT AS position
  FROM ({_READABLE})
), named AS (SELECT *, entry ->> '$.id' AS sector_id FROM listed)
SELECT *, min(position) OVER same AS first_position FROM named
WINDOW same AS (PARTITION BY version_id, sector_id) QUALIFY position = max(position) OVER same"""

_NEWEST_ENTRIES = f"SELECT * FROM ({_ENTRIES}) WHERE version_id = (SELECT max(version_id) FROM report_versions)"


def _json_leaves_sql(entries: str, keys: str) -> str:
    """The scalars and empty containers in each ``entry``, with the ``steps`` that lead to them."""
    return f"""
WITH RECURSIVE nodes AS (
  SELECT {keys}, []::VARCHAR[] AS steps, entry AS node FROM {entries}
  UNION ALL
  SELECT {keys}, list_append(steps, step.key), coalesce(step.value, 'null')
  FROM nodes, json_each(node) AS step WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT {keys}, steps, json_type(node) = 'VARCHAR' AS quoted, {sql.json_number("node", "$", "DOUBLE")} AS number_value,
  CASE WHEN number_value IS NULL THEN coalesce({sql.json_string("node", "$")}, json(node)::VARCHAR) END AS text_value
FROM nodes WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY') OR json(node)::VARCHAR IN ('[]', '{{}}')"""


REPORT_READ = f"""
SELECT version_id, sector_id, position, {sql.json_string("entry", "$.nome")} AS nome,
  {sql.json_number("entry", "$.news.count", "BIGINT")} AS count30,
  {sql.json_number("entry", "$.news.momentum", "DOUBLE")} AS momentum,
  {sql.json_string("entry", "$.news.trend")} AS trend, {sql.json_string("entry", "$.estrutura.fonte")} AS fonte,
  {sql.json_number("entry", "$.estrutura.ativas", "BIGINT")} AS ativas,
  len({sql.json_list("entry", "$.feed")})::INT AS feed_items,
    len({sql.json_list("entry", "$.teses")})::INT AS teses_count,
  base_cnpj
FROM ({_ENTRIES})"""

REPORT_CHANGES = f"""
WITH entries AS MATERIALIZED ({_ENTRIES}),
contents AS MATERIALIZED (
  SELECT version_id, sector_id, steps[1] AS block,
    list((steps, quoted, number_value, text_value) ORDER BY steps) AS content
  FROM ({_json_leaves_sql("entries", "version_id, sector_id")}) GROUP BY ALL
), chain AS (SELECT version_id, lag(version_id) OVER (ORDER BY version_id) AS previous_id FROM ({_READABLE})),
former AS (SELECT chain.version_id, sector_id, block, content
  FROM chain JOIN contents ON contents.version_id = previous_id)
SELECT version_id, sector_id, previous_id,
  CASE WHEN count(o.content) = 0 THEN 'added' WHEN count(n.content) = 0 THEN 'removed' ELSE 'altered' END AS change,
  CASE WHEN change = 'altered' THEN list(block ORDER BY block) FILTER (o.content IS DISTINCT FROM n.content) ELSE [] END
    AS blocks
FROM former o FULL JOIN contents n USING (version_id, sector_id, block) JOIN chain USING (version_id)
GROUP BY version_id, sector_id, previous_id HAVING bool_or(o.content IS DISTINCT FROM n.content)"""

REPORT_VALIDATION = f"""
WITH parts AS (
  SELECT *, json_type(entry, '$.news') = 'OBJECT' AS has_news,
    len(json_keys(entry, '$.estrutura')) > 0 AS has_structure,
    {sql.json_list("entry", "$.news.serie")} AS serie, {sql.json_list("entry", "$.feed")} AS feed,
    [{sql.json_number("item", "$[2]", "DOUBLE")} FOR item IN {sql.json_list("entry", "$.estrutura.cnae")}] AS actives
  FROM ({_ENTRIES})
), checked AS (
  SELECT version_id, sector_id, unnest([
    CASE WHEN first_position < position THEN 'repeated_id' END,
    CASE WHEN NOT list_has_all(json_keys(entry), ['news', 'feed', 'estrutura', 'fonteSetorial', 'teses'])
      THEN 'missing_block' END,
    CASE WHEN has_news AND coalesce(entry ->> '$.news.trend', '') NOT IN ('up', 'down', 'flat') THEN 'bad_trend' END,
    CASE WHEN has_news AND [json_array_length(item) FOR item IN serie] IS DISTINCT FROM [2, 2, 2, 2, 2, 2]
      THEN 'bad_serie' END,
    CASE WHEN len([1 FOR tipo IN json_keys(entry, '$.news.eventos') IF tipo NOT IN {sql.EVENT_TYPES}]) > 0
      THEN 'bad_type' END,
    CASE WHEN json_exists(entry, '$.feed')
      AND (feed IS NULL OR len(feed) > 8 OR len([1 FOR item IN feed IF json_array_length(item) = 6]) < len(feed))
      THEN 'bad_feed' END,
    CASE WHEN has_structure AND coalesce({sql.json_string("entry", "$.estrutura.fonte")}, '') = '' THEN 'no_source' END,
    CASE WHEN has_structure AND list_sort(json_keys(entry, '$.estrutura.porte'))
      IS DISTINCT FROM ['DEMAIS', 'EPP', 'ME']
      THEN 'bad_porte' END,
    CASE WHEN has_structure
      AND ({sql.json_number("entry", "$.estrutura.ativas", "DOUBLE")} = coalesce(list_sum(actives), 0)) IS NOT TRUE
      THEN 'bad_total' END]) AS fault
  FROM parts
)
SELECT * FROM checked WHERE fault IS NOT NULL
UNION ALL
SELECT version_id, '', 'unreadable' FROM report_versions ANTI JOIN ({_READABLE}) USING (version_id)"""

_SERIE = ", ".join(
    sql.count_if(f"{sql.month('date')} = DATE '2026-0{number}-01'")
    for number in range(2, 8)
)


def _news_report_sql(articles: str, arrival: str = "seen_ts, page_id, pos") -> str:
    """Each sector's blocks, from its relevant ``articles``. Those without a title stay out of the feed."""
    return f"""
WITH relevant AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY sector_id ORDER BY title IS NULL, date DESC, {arrival}) AS place
  FROM ({articles})
), scores AS (
  SELECT sector_id, sector_order, nome, cor, {sql.momentum_aggs()}, [{_SERIE}] AS serie,
    coalesce(list(json_array(strftime(date, '%d/%m'), source, title, tipo, empresas, valor) ORDER BY place)
      FILTER (place <= 8 AND title IS NOT NULL), []) AS feed
  FROM sectors LEFT JOIN relevant USING (sector_id) GROUP BY sector_id, sector_order, nome, cor
), mixes AS (
  SELECT sector_id, list({{'key': tipo, 'value': n}} ORDER BY tipo) AS mix
  FROM (SELECT sector_id, tipo, count(*) AS n FROM relevant GROUP BY ALL) GROUP BY sector_id
)
SELECT scores.*, coalesce(mix, []) AS mix, coalesce(entry -> '$.estrutura', '{{}}') AS estrutura,
  coalesce(entry -> '$.fonteSetorial', '{{}}') AS fonte_setorial, coalesce(entry -> '$.teses', '[]') AS teses
FROM scores LEFT JOIN mixes USING (sector_id) LEFT JOIN ({_NEWEST_ENTRIES}) USING (sector_id)"""


_RELEVANT_HITS = f"SELECT * FROM ({LABELLED_HITS}) WHERE relevante"
_NEWS_REPORT = _news_report_sql(_RELEVANT_HITS)
_NEWS_FIGURES = """count30, avg90, momentum, trend, serie,
  [part.key || ':' || part.value FOR part IN mix] AS eventos, [item ->> '$[2]' FOR item IN feed] AS feed_titles"""

# The last three columns are JSON texts, equal to the query's as values but not in layout.
NEWS_BACKFILL_JOB = f"""
SELECT sector_id, sector_order, nome, cor, {_NEWS_FIGURES},
  estrutura::VARCHAR AS estrutura, fonte_setorial::VARCHAR AS fonte_setorial, teses::VARCHAR AS teses
FROM ({_NEWS_REPORT})"""

_ADMITTED = f"""
SELECT sector_id, date, 'Tese' AS tipo
FROM (SELECT sector_id, url, min(date) AS date FROM ({ARCHIVE_FALLBACK_EXTRACT}) WHERE url <> '' GROUP BY ALL) a
ANTI JOIN ({_RELEVANT_HITS}) s ON s.sector_id = a.sector_id AND {sql.month("s.date")} = {sql.month("a.date")}"""

NEWS_ARCHIVE_JOB = f"""
WITH admitted AS MATERIALIZED ({_ADMITTED}), tallies AS (
  SELECT sector_id, count(*) AS n, list_sort(list(DISTINCT strftime(date, '%Y-%m'))) AS months
  FROM admitted GROUP BY ALL
)
SELECT sector_id, {_NEWS_FIGURES}, coalesce(n, 0) AS archive_articles, coalesce(months, []) AS archive_months,
  json_array_length(teses)::INT AS teses_count
FROM ({_news_report_sql(f"{_RELEVANT_HITS} UNION ALL BY NAME FROM admitted")}) LEFT JOIN tallies USING (sector_id)"""

LABEL_RECOVERY_JOB = f"""
WITH hits AS MATERIALIZED (
  SELECT *, defaulted AND length(title) <= 300 AS recovered, {sql.mark_word_boundaries("title")} AS text FROM ({LABELLED_HITS})
), needles AS MATERIALIZED (SELECT *, {sql.mark_word_boundaries("term")} AS needle FROM event_rules), relabelled AS MATERIALIZED (
  SELECT h.* REPLACE (coalesce(r.relevante, h.relevante) AS relevante, coalesce(r.tipo, h.tipo) AS tipo)
  FROM hits h LEFT JOIN needles r ON recovered AND contains(text, needle)
  QUALIFY row_number() OVER (PARTITION BY sector_id, fingerprint ORDER BY rule_order) = 1
), tallies AS (
  SELECT sector_id, {sql.count_if("defaulted")} AS defaulted_before,
    {sql.count_if("defaulted AND NOT recovered")} AS defaulted_after,
    {sql.count_if("recovered AND NOT relevante")} AS removed
  FROM sectors LEFT JOIN relabelled USING (sector_id) GROUP BY ALL
)
SELECT tallies.*, old_momentum, {_NEWS_FIGURES}
FROM tallies JOIN (SELECT sector_id, momentum AS old_momentum FROM ({_NEWS_REPORT})) USING (sector_id)
JOIN ({_news_report_sql("FROM relabelled WHERE relevante")}) USING (sector_id)"""

REGISTRY_STRUCTURE_JOB = f"""
SELECT sector_id, fonte IS NOT NULL AS updated, s.* EXCLUDE (sector_id),
  {sql.json_number("entry", "$.news.count", "BIGINT")} AS kept_count30,
  first_value(coalesce(fonte, {sql.json_string("entry", "$.estrutura.fonte")}, base_cnpj))
    OVER (ORDER BY first_position) AS base_cnpj
FROM ({_NEWEST_ENTRIES}) LEFT JOIN ({SECTOR_STRUCTURE}) s USING (sector_id)"""

SECTOR_REPORT_JOB = f"""
SELECT sector_id, sector_order, nome, count30, momentum, trend, len(feed)::INT AS feed_items, fonte, ativas,
  aberturas12m - baixas12m AS net12m, capital_medio, json_array_length(teses)::INT AS teses_count,
  '20/07/2026' AS gerado_em,
  coalesce(first_value(coalesce(fonte, {sql.json_string("estrutura", "$.fonte")}))
    OVER (ORDER BY sector_order, sector_id),
    (SELECT max(base_cnpj) FROM ({_NEWEST_ENTRIES}))) AS base_cnpj
FROM ({_NEWS_REPORT}) LEFT JOIN ({SECTOR_STRUCTURE}) USING (sector_id)"""

_RULED_NEWS = _news_report_sql(
    f"SELECT *, [] AS empresas, '' AS valor FROM ({RELEVANT_ARTICLES})", "seen_ts, seq"
)

STREAM_REPORT_JOB = f"""
SELECT sector_id, sector_order, {_NEWS_FIGURES}, kept.* EXCLUDE (sector_id)
FROM ({_RULED_NEWS}) JOIN (
  SELECT sector_id, fonte, ativas, net12m, capital_medio, teses_count, gerado_em, base_cnpj FROM ({SECTOR_REPORT_JOB})
) kept USING (sector_id)"""

REPORT_EXPORT_JSON = f"""
WITH buckets AS (
  SELECT sector_id, list(json_array(code, label, ativas, aberturas, baixas) ORDER BY rank) AS cnae
  FROM ({BUCKET_DEMOGRAPHY}) GROUP BY sector_id
), exported AS MATERIALIZED (
  SELECT sector_id, json_object('id', sector_id, 'nome', nome, 'cor', cor,
    'news', json_object('count', count30, 'avg90', avg90, 'momentum', momentum, 'trend', trend,
      'serie', [json_array({sql.MONTH_LABELS}[i + 1], serie[i]) FOR i IN range(1, 7)],
        'eventos', map_from_entries(mix)),
    'feed', feed,
    'estrutura', CASE WHEN fonte IS NULL THEN estrutura ELSE json_object('fonte', fonte, 'ativas', ativas,
      'aberturas12m', aberturas12m, 'baixas12m', baixas12m, 'capitalMedio', capital_medio,
      'porte', json_object('ME', share_me, 'EPP', share_epp, 'DEMAIS', share_demais), 'cnae', coalesce(cnae, [])) END,
    'fonteSetorial', fonte_setorial, 'teses', teses) AS entry
  FROM ({_NEWS_REPORT}) LEFT JOIN ({SECTOR_STRUCTURE}) USING (sector_id) LEFT JOIN buckets USING (sector_id)
)
SELECT sector_id, array_to_string(steps, '/') AS path, text_value, number_value
FROM ({_json_leaves_sql("exported", "sector_id")})"""
