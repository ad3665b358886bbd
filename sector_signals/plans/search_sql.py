"""DuckDB SQL equivalents of the queries in ``search``."""

from sector_signals.plans import sql_parts as sql

_PAGES = f"""
SELECT *, coalesce(status = 200 AND json_type(response) = 'OBJECT', false) AS usable
FROM (SELECT * REPLACE ({sql.to_utc("slice_start")} AS slice_start, {sql.to_utc("fetched_at")} AS fetched_at),
        {sql.strip("body")} AS bare, {sql.try_parse_json("bare")} AS response FROM article_pages)"""

PAGE_HITS = f"""
WITH listed AS (SELECT *, {sql.json_list("response", "$.articles")} AS hits FROM ({_PAGES}) WHERE usable),
elements AS (SELECT page_id, sector_id, slice_start, unnest(hits) AS hit, generate_subscripts(hits, 1) AS n
  FROM listed),
fields AS (
  SELECT *, {sql.json_string("hit", "$.seendate")} AS seendate FROM elements WHERE json_type(hit) = 'OBJECT'
)
SELECT page_id, (n - 1)::INT AS pos, sector_id, coalesce({sql.parse_seendate("seendate")}, slice_start) AS seen_ts,
  {sql.parse_seendate("seendate")} IS NOT NULL AS stamp_valid, seendate, {sql.json_string("hit", "$.title")} AS title,
  {sql.json_string("hit", "$.domain")} AS domain, {sql.json_string("hit", "$.url")} AS url
FROM fields"""

QUARANTINED_PAGES = f"""
SELECT page_id, sector_id, slice_start, fetched_at, status,
  CASE WHEN status IS NULL THEN 'no_response' WHEN status <> 200 THEN 'bad_status' WHEN body IS NULL THEN 'no_body'
       WHEN response IS NULL THEN 'invalid_json' ELSE 'not_an_object' END AS reason, body
FROM ({_PAGES}) WHERE NOT usable"""

_COPIES = f"""
SELECT sector_id, {sql.fingerprint("title", "seendate")} AS fingerprint, page_id, pos, seen_ts,
  CASE WHEN stamp_valid THEN seen_ts::DATE ELSE {sql.TODAY} END AS date, NOT stamp_valid AS date_imputed,
  {sql.strip("title")} AS title, coalesce(domain, '') AS source, coalesce(url, '') AS url
FROM ({PAGE_HITS}) WHERE {sql.IN_HORIZON} AND {sql.strip("title")} <> '' AND seendate <> ''"""

_FIRST_COPY = "row_number() OVER (PARTITION BY sector_id, fingerprint ORDER BY seen_ts, page_id, pos) = 1"

PAGE_ARTICLES = f"SELECT * FROM ({_COPIES}) QUALIFY {_FIRST_COPY}"

NEWS_INCREMENTAL_UPSERT = f"""
WITH runs AS (
  SELECT page_id, CASE WHEN {sql.to_utc("fetched_at")} < DATE '2026-05-01' THEN 1
                       WHEN {sql.to_utc("fetched_at")} < DATE '2026-07-01' THEN 2 ELSE 3 END AS run
  FROM article_pages
)
SELECT sector_id, fingerprint, page_id, pos, date, title,
  min(run) OVER (PARTITION BY sector_id, fingerprint) AS inserted_run, run AS written_run
FROM ({_COPIES}) JOIN runs USING (page_id) QUALIFY {_FIRST_COPY}"""

CALLED_LABELS = f"""
WITH unfenced AS (
  SELECT *, regexp_replace(regexp_replace({sql.strip("reply")}, '^```json', ''), '```$', '') AS inside,
    {sql.strip("inside")} AS bare, {sql.try_parse_json("bare")} AS parsed, {sql.json_list("parsed", "$")} AS answers
  FROM label_replies
), sent AS (SELECT *, unnest(titles) AS title, generate_subscripts(titles, 1) AS n FROM unfenced),
paired AS (SELECT *, CASE WHEN json_type(answers[n]) = 'OBJECT' THEN answers[n] END AS answer FROM sent)
SELECT batch_id, (n - 1)::INT AS pos, sector_id, title,
  coalesce({sql.json_number("answer", "$.relevante", "DOUBLE")} <> 0,
    json_extract(answer, '$.relevante')::VARCHAR NOT IN ('false', 'null', '""', '[]', '{{}}'), true) AS relevante,
  CASE WHEN (answer ->> '$.tipo') IN {sql.EVENT_TYPES} THEN answer ->> '$.tipo' ELSE 'Tese' END AS tipo,
  coalesce([entry ->> '$' FOR entry IN {sql.json_list("answer", "$.empresas")} IF json_type(entry) = 'VARCHAR'], [])
    AS empresas,
  coalesce({sql.json_string("answer", "$.valor")}, '') AS valor, answer IS NULL AS defaulted,
  {sql.to_utc("called_at")} AS called_at
FROM paired"""

REPLY_LABELS = f"SELECT * EXCLUDE (called_at) FROM ({CALLED_LABELS})"

LABELLED_HITS = f"""
WITH latest AS (
  SELECT * FROM ({CALLED_LABELS})
  QUALIFY row_number() OVER (PARTITION BY sector_id, title ORDER BY called_at DESC, batch_id DESC, pos DESC) = 1
)
SELECT a.*, batch_id, coalesce(relevante, true) AS relevante, coalesce(tipo, 'Tese') AS tipo,
  coalesce(empresas, []) AS empresas, coalesce(valor, '') AS valor, coalesce(defaulted, true) AS defaulted
FROM ({PAGE_ARTICLES}) a LEFT JOIN latest l ON l.sector_id = a.sector_id AND l.title = a.title"""

LABELLED_ARTICLES = f"""
SELECT sector_id, fingerprint, date, source, title, batch_id, relevante, tipo, empresas, valor, defaulted
FROM ({LABELLED_HITS})"""

SEARCH_GAPS = f"""
WITH full_pages AS (
  SELECT page_id, max(seen_ts) AS last_hit FROM ({PAGE_HITS}) GROUP BY page_id HAVING count(*) >= 250
), covered AS MATERIALIZED (
  SELECT sector_id, slice_start, least(slice_start + INTERVAL 7 DAYS, fetched_at, last_hit) AS until
  FROM ({_PAGES}) LEFT JOIN full_pages USING (page_id) WHERE usable AND until > slice_start
), openings AS (
  SELECT sector_id, {sql.HORIZON_START} AS start FROM sectors
  UNION SELECT sector_id, until FROM covered JOIN sectors USING (sector_id) WHERE until > {sql.HORIZON_START}
)
SELECT o.sector_id, start, least(min(slice_start), {sql.HORIZON_START} + INTERVAL 180 DAYS) AS "end"
FROM openings o LEFT JOIN covered c ON c.sector_id = o.sector_id AND until > start
GROUP BY o.sector_id, start HAVING "end" > start"""

INGEST_FUNNEL = f"""
WITH pages AS (
  SELECT sector_id, usable, floor((epoch(slice_start) - epoch({sql.HORIZON_START})) / 604800) AS slice,
    coalesce(h.n, 0) AS hits, coalesce(a.n, 0) AS articles
  FROM ({_PAGES})
  LEFT JOIN (SELECT page_id, count(*) AS n FROM ({PAGE_HITS}) GROUP BY ALL) h USING (page_id)
  LEFT JOIN (SELECT page_id, count(*) AS n FROM ({PAGE_ARTICLES}) GROUP BY ALL) a USING (page_id)
), counted AS (
  SELECT sector_id, slice::INT AS slice, count(usable) AS pages, {sql.count_if("NOT usable")} AS failed_pages,
    {sql.count_if("hits >= 250")} AS full_pages, coalesce(sum(hits), 0)::BIGINT AS received,
    coalesce(sum(articles), 0)::BIGINT AS kept
  FROM (SELECT sector_id, unnest(range(26)) AS slice FROM sectors) LEFT JOIN pages USING (sector_id, slice)
  GROUP BY ALL
)
SELECT *, (sum(kept) OVER (PARTITION BY sector_id ORDER BY slice))::BIGINT AS kept_total, received = 0 AS gap
FROM counted"""

COMPANY_MOMENTUM = f"""
WITH named AS (SELECT *, unnest({sql.normalized_name_set("empresas")}) AS company FROM ({LABELLED_ARTICLES}) WHERE relevante),
scored AS (
  SELECT sector_id, company, count(*) AS articles, count(DISTINCT nullif(source, '')) AS sources, {sql.momentum_aggs()},
    max(date) AS last_date, first(tipo ORDER BY date DESC, fingerprint) AS last_tipo
  FROM named GROUP BY sector_id, company
)
SELECT *, row_number() OVER (PARTITION BY sector_id ORDER BY count30 DESC, articles DESC, company) AS rank
FROM scored"""

DEAL_VALUES = rf"""
WITH parts AS (
  SELECT *, regexp_extract(lower({sql.strip("valor")}),
    '^(r|us)\$ ?([0-9.,]+)(?: ?(mil|m|mi|milhão|milhões|b|bi|bilhão|bilhões))?$', ['sign', 'digits', 'unit']) AS part
  FROM ({LABELLED_ARTICLES}) WHERE relevante AND valor <> ''
), numbers AS (
  SELECT *, CASE WHEN regexp_full_match(part.digits, '[0-9]+(\.[0-9]{{3}})*(,[0-9]+)?')
                   THEN replace(replace(part.digits, '.', ''), ',', '.')::DOUBLE
                 WHEN regexp_full_match(part.digits, '[0-9]+\.[0-9]+')
                   THEN try_cast(part.digits AS DOUBLE) END AS number
  FROM parts
)
SELECT sector_id, fingerprint, date, tipo, valor,
  CASE WHEN number IS NULL THEN NULL WHEN part.sign = 'r' THEN 'BRL' ELSE 'USD' END AS currency,
  number * CASE WHEN part.unit = 'mil' THEN 1e3 WHEN part.unit LIKE 'm%' THEN 1e6
                WHEN part.unit LIKE 'b%' THEN 1e9 ELSE 1 END AS amount
FROM numbers"""

DEAL_FLOW = f"""
WITH deals AS (
  SELECT a.sector_id, a.tipo, {sql.normalized_name_set("empresas")} AS parties, {sql.month("min(a.date)")} AS month,
    max(amount) FILTER (currency = 'BRL') AS reais
  FROM ({LABELLED_ARTICLES}) a LEFT JOIN ({DEAL_VALUES}) v USING (sector_id, fingerprint)
  WHERE relevante AND a.tipo IN ('M&A', 'Captação', 'IPO') GROUP BY 1, 2, 3
)
SELECT sector_id, tipo, month, count(*) AS deals, count(reais) AS valued_deals, sum(reais) AS total_brl,
  median(reais) AS median_brl, max(reais) AS largest_brl
FROM deals WHERE len(parties) > 0 GROUP BY ALL"""

DEAL_NETWORKS = f"""
WITH named AS (
  SELECT batch_id, pos, unnest({sql.normalized_name_set("empresas")}) AS company
  FROM ({REPLY_LABELS}) WHERE relevante AND tipo = 'M&A'
), ties AS MATERIALIZED (
  SELECT DISTINCT x.company AS a, y.company AS b FROM named x JOIN named y USING (batch_id, pos)
  WHERE x.company <> y.company
)
SELECT a AS company, partners, root AS network, count(*) OVER (PARTITION BY root) AS network_size,
  first_value(a) OVER (PARTITION BY root ORDER BY partners DESC, a) AS hub
FROM (SELECT a, count(*) AS partners FROM ties GROUP BY a) JOIN ({sql.connected_components("ties")}) ON node = a"""

SOURCE_SCORECARD = f"""
WITH received AS (
  SELECT {sql.normalize_domain("domain")} AS outlet, count(*) AS hits FROM ({PAGE_HITS}) WHERE {sql.IN_HORIZON} GROUP BY ALL
), counted AS (
  SELECT outlet, hits, count(fingerprint) AS articles, {sql.count_if("NOT defaulted")} AS judged,
    {sql.count_if("NOT relevante")} AS irrelevant
  FROM received LEFT JOIN ({LABELLED_ARTICLES}) ON {sql.normalize_domain("source")} = outlet GROUP BY ALL
)
SELECT *, articles / hits AS kept_share, irrelevant / nullif(judged, 0) AS noise_share FROM counted"""

TERM_NOISE = f"""
WITH listed AS (SELECT sector_id, unnest(list_distinct(terms)) AS term FROM sectors),
found AS (
  SELECT sector_id, term, relevante, count(*) OVER (PARTITION BY sector_id, fingerprint) AS terms_found
  FROM ({LABELLED_ARTICLES}) JOIN listed USING (sector_id)
  WHERE NOT defaulted AND contains({sql.mark_word_boundaries("title")}, {sql.mark_word_boundaries("term")})
)
SELECT sector_id, term, count(relevante) AS articles, {sql.count_if("NOT relevante")} AS irrelevant,
  {sql.count_if("relevante AND terms_found = 1")} AS sole_relevant, irrelevant / nullif(articles, 0) AS noise_share
FROM listed LEFT JOIN found USING (sector_id, term) GROUP BY sector_id, term"""

TERM_SUGGESTIONS = f"""
WITH judged AS MATERIALIZED (SELECT * FROM ({LABELLED_ARTICLES}) WHERE relevante AND NOT defaulted),
held AS (SELECT sector_id, unnest(list_distinct({sql.tokenize("title")})) AS word FROM judged),
lifted AS (
  SELECT sector_id, word, articles, (articles / own_rows) / (holders / (SELECT count(*) FROM judged)) AS lift, terms
  FROM (SELECT sector_id, word, count(*) AS articles FROM held GROUP BY ALL)
  JOIN (SELECT word, count(*) AS holders FROM held GROUP BY ALL) USING (word)
  JOIN (SELECT sector_id, count(*) AS own_rows FROM judged GROUP BY ALL) USING (sector_id)
  JOIN sectors USING (sector_id)
)
SELECT sector_id, (row_number() OVER (PARTITION BY sector_id ORDER BY articles * ln(lift) DESC, word))::INT AS rank,
  word, articles, lift, articles * ln(lift) AS score
FROM lifted
WHERE length(word) >= 4 AND articles >= 3 AND lift > 1
  AND NOT coalesce(list_contains({sql.tokenize("array_to_string(terms, ' ')")}, word), false)
QUALIFY rank <= 20"""

_RECENT, _BASE = (
    f"relevante AND {sql.age_between('date', *day_range)}"
    for day_range in ((1, 30), (31, 120))
)

LABEL_FAILURE_AUDIT = f"""
SELECT * EXCLUDE (avg90, strict_avg90) FROM (
  SELECT sector_id, count(fingerprint) AS articles, count(fingerprint) - count(batch_id) AS unsent,
    {sql.count_if("defaulted AND batch_id IS NOT NULL")} AS failed, {sql.momentum_aggs(_RECENT, _BASE)},
    {sql.momentum_aggs(f"{_RECENT} AND NOT defaulted", f"{_BASE} AND NOT defaulted", "strict_")}
  FROM sectors LEFT JOIN ({LABELLED_ARTICLES}) USING (sector_id) GROUP BY sector_id
)"""

LABEL_STABILITY = f"""
WITH cast_votes AS (
  SELECT *, CASE WHEN relevante THEN tipo ELSE 'irrelevant' END AS vote
  FROM ({CALLED_LABELS}) WHERE NOT defaulted AND title IS NOT NULL
), tallied AS (SELECT *, count(*) OVER (PARTITION BY sector_id, title, vote) AS alike FROM cast_votes)
SELECT sector_id, title, count(*) AS votes, count(DISTINCT vote)::INT AS answers,
  first(vote ORDER BY alike DESC, vote) AS majority, max(alike) / count(*) AS agreement,
  last(vote ORDER BY called_at, batch_id, pos) AS latest
FROM tallied GROUP BY ALL HAVING count(*) >= 2"""

RULE_MODEL_AGREEMENT = f"""
WITH judged AS MATERIALIZED (SELECT *, {sql.mark_word_boundaries("title")} AS text FROM ({REPLY_LABELS}) WHERE NOT defaulted),
compared AS (
  SELECT coalesce(r.term, '') AS term,
    CASE WHEN r.term IS NULL THEN 'Tese' WHEN r.relevante THEN r.tipo ELSE 'irrelevant' END AS rule_class,
    CASE WHEN j.relevante THEN j.tipo ELSE 'irrelevant' END AS model_class
  FROM judged j LEFT JOIN event_rules r ON contains(text, {sql.mark_word_boundaries("r.term")})
  QUALIFY row_number() OVER (PARTITION BY batch_id, pos ORDER BY rule_order) = 1
)
SELECT *, n / sum(n) OVER (PARTITION BY term) AS share FROM (SELECT *, count(*) AS n FROM compared GROUP BY ALL)"""
