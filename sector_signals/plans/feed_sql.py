"""DuckDB SQL reference implementations of the queries in ``feed``."""

from sector_signals.plans import sql_parts as sql

DELIVERIES = f"SELECT * REPLACE ({sql.to_utc('seen_ts')} AS seen_ts) FROM raw_articles"
HEADLINES = f"SELECT DISTINCT * FROM ({DELIVERIES})"

MATCHED_HEADLINES = f"""
WITH headlines AS MATERIALIZED (SELECT *, {sql.mark_word_boundaries("title")} AS text FROM ({HEADLINES})),
listed AS MATERIALIZED (
  SELECT *, {sql.mark_word_boundaries("term")} AS needle FROM (SELECT DISTINCT sector_id, country, unnest(terms) AS term FROM sectors)
)
SELECT sector_id, seq, seen_ts, seendate, title, domain, url, list(term ORDER BY term) AS matched_terms
FROM headlines JOIN listed ON sourcecountry = country AND contains(text, needle) GROUP BY ALL"""

SECTOR_MATCHES = (
    f"SELECT sector_id, seq, seen_ts, matched_terms FROM ({MATCHED_HEADLINES})"
)

ARTICLE_COPIES = f"""
SELECT sector_id, {sql.fingerprint("title", "seendate")} AS fingerprint, seq, seen_ts,
  coalesce(({sql.parse_seendate("seendate")})::DATE, {sql.TODAY}) AS date, {sql.parse_seendate("seendate")} IS NULL AS date_imputed,
  {sql.strip("title")} AS title, coalesce(domain, '') AS source, coalesce(url, '') AS url
FROM ({MATCHED_HEADLINES}) WHERE seendate <> ''"""

SECTOR_ARTICLES = f"""
SELECT *, count(*) OVER (PARTITION BY sector_id, fingerprint) AS copies FROM ({ARTICLE_COPIES}) WHERE {sql.IN_HORIZON}
QUALIFY row_number() OVER (PARTITION BY sector_id, fingerprint ORDER BY seen_ts, seq) = 1"""

COMPANY_MENTIONS = f"""
WITH listings AS MATERIALIZED (
  SELECT *, count(*) OVER (PARTITION BY parts) > 1 AS ambiguous
  FROM (SELECT DISTINCT cnpj_basico, {sql.tokenize("name")} AS parts FROM company_names) WHERE len(parts) > 0
), places AS (
  SELECT *, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
  FROM (SELECT seq, seen_ts, {sql.tokenize("title")} AS tokens FROM ({HEADLINES}))
), found AS MATERIALIZED (
  SELECT seq, cnpj_basico, array_to_string(parts, ' ') AS name, ambiguous, seen_ts, place, len(parts) AS span
  FROM places JOIN listings ON token = parts[1] WHERE tokens[place:place + len(parts) - 1] = parts
)
SELECT DISTINCT seq, cnpj_basico, name, ambiguous, seen_ts FROM found f
WHERE NOT EXISTS (
  FROM found g WHERE g.seq = f.seq AND g.span > f.span AND g.place <= f.place AND g.place + g.span >= f.place + f.span
)"""

RULED_HEADLINES = f"""
WITH headlines AS MATERIALIZED (SELECT seq, {sql.mark_word_boundaries("title")} AS text FROM ({HEADLINES})),
needles AS MATERIALIZED (SELECT *, {sql.mark_word_boundaries("term")} AS needle FROM event_rules)
SELECT seq, rule_order, coalesce(relevante, true) AS relevante, coalesce(tipo, 'Tese') AS tipo
FROM headlines LEFT JOIN needles ON contains(text, needle)
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY rule_order) = 1"""

_RULED_ARTICLES = (
    f"SELECT * FROM ({SECTOR_ARTICLES}) JOIN ({RULED_HEADLINES}) USING (seq)"
)
RELEVANT_ARTICLES = f"SELECT * FROM ({_RULED_ARTICLES}) WHERE relevante"

_LABELLED_ARTICLES = rf"""
WITH named AS (SELECT seq, list_sort(list(DISTINCT name)) AS names FROM ({COMPANY_MENTIONS}) GROUP BY seq),
priced AS (
  SELECT *, regexp_extract(title,
    '(R\$ ?[0-9]+(?:[.,][0-9]+)*)(?:( ?(?i:mil|mi|m|milhão|milhões|bi|b|bilhão|bilhões))(?:\PL|$))?',
    ['amount', 'unit']) AS price
  FROM ({_RULED_ARTICLES})
)
SELECT *, coalesce(names, []) AS empresas, price.amount || price.unit AS valor
FROM priced LEFT JOIN named USING (seq)"""

RULE_LABELS = f"SELECT sector_id, seq, date, rule_order, relevante, tipo, empresas, valor FROM ({_LABELLED_ARTICLES})"

SECTOR_MOMENTUM = f"""
SELECT sector_id, {sql.momentum_aggs()} FROM sectors LEFT JOIN ({RELEVANT_ARTICLES}) USING (sector_id) GROUP BY sector_id"""

MOMENTUM_HISTORY = f"""
WITH scores AS MATERIALIZED (
  SELECT sector_id, day AS as_of, {sql.momentum_aggs("day - date BETWEEN 1 AND 30", "day - date BETWEEN 31 AND 120")}
  FROM (SELECT sector_id, day FROM sectors, {sql.date_spine("2026-05-22", "2026-07-20", "1 DAY")})
  LEFT JOIN ({RELEVANT_ARTICLES}) USING (sector_id) GROUP BY sector_id, day
)
SELECT *, (as_of - (SELECT coalesce(max(o.as_of), DATE '2026-05-21') FROM scores o
                    WHERE o.sector_id = s.sector_id AND o.as_of < s.as_of AND o.trend <> s.trend))::INT AS trend_days
FROM scores s"""

NEWS_BURSTS = f"""
WITH days AS (
  SELECT s.sector_id, day AS date, count(seq) AS articles
  FROM (SELECT sector_id, day FROM sectors, {sql.date_spine("2026-01-22", "2026-07-19", "1 DAY")}) s
  LEFT JOIN ({SECTOR_ARTICLES}) a ON a.sector_id = s.sector_id AND a.date = day AND NOT date_imputed GROUP BY ALL
)
SELECT *, avg(articles) OVER earlier AS baseline, stddev_pop(articles) OVER earlier AS deviation FROM days
WINDOW earlier AS (PARTITION BY sector_id ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY date >= DATE '2026-02-19' AND articles >= 5 AND articles > baseline + 3 * deviation + 1e-9"""

NEWS_COUNTS = f"""
WITH periods AS (
  SELECT sector_id, tipo, unnest(['day', 'month', 'all']) AS grain,
    unnest([strftime(date, '%Y-%m-%d'), strftime(date, '%Y-%m'), 'all']) AS period
  FROM ({RELEVANT_ARTICLES})
), cells AS (
  SELECT sector_id, grain, period, coalesce(tipo, 'all') AS tipo, count(*) AS articles
  FROM periods GROUP BY sector_id, grain, period, ROLLUP (periods.tipo)
)
SELECT *, 2 * articles / sum(articles) OVER (PARTITION BY sector_id, period) AS share FROM cells"""

LATEST_FEED = f"""
SELECT sector_id, (row_number() OVER (PARTITION BY sector_id ORDER BY date DESC, seen_ts, seq))::INT AS rank, seq,
  strftime(date, '%d/%m') AS dia, source, title, tipo, empresas, valor
FROM ({_LABELLED_ARTICLES}) WHERE relevante QUALIFY rank <= 8"""

SLICE_CAP = f"""
WITH sliced AS (
  SELECT *, floor((epoch(seen_ts) - epoch({sql.HORIZON_START})) / 604800)::INT AS slice
  FROM ({SECTOR_MATCHES}) WHERE {sql.IN_HORIZON}
)
SELECT sector_id, slice, (row_number() OVER (PARTITION BY sector_id, slice ORDER BY seen_ts, seq))::INT AS rank,
  seq, seen_ts, greatest(count(*) OVER (PARTITION BY sector_id, slice) - 250, 0) AS dropped
FROM sliced QUALIFY rank <= 250"""

_BATCHED = f"""
SELECT *, place // 20 AS batch_no, (place % 20)::INT AS pos
FROM (SELECT *, row_number() OVER (PARTITION BY sector_id ORDER BY seen_ts, seq) - 1 AS place
  FROM ({_RULED_ARTICLES}))"""

HEADLINE_BATCHES = f"""
SELECT sector_id, batch_no, list(seq ORDER BY pos) AS seqs,
  string_agg((pos + 1) || '. ' || title, chr(10) ORDER BY pos) AS prompt
FROM ({_BATCHED}) GROUP BY ALL"""

CLASSIFY_HEADLINES = f"""
SELECT sector_id, seq, batch_no, pos, failed OR relevante AS relevante,
  CASE WHEN failed OR tipo NOT IN {sql.EVENT_TYPES} THEN 'Tese' ELSE tipo END AS tipo, failed AS defaulted
FROM (SELECT *, max(length(title)) OVER (PARTITION BY sector_id, batch_no) > 300 AS failed FROM ({_BATCHED}))"""

SECTOR_OVERLAP = f"""
WITH matches AS MATERIALIZED (
  SELECT sector_id, seq, [lower(term) FOR term IN matched_terms] AS found FROM ({SECTOR_MATCHES})
), sizes AS (SELECT sector_id, count(seq) AS n FROM sectors LEFT JOIN matches USING (sector_id) GROUP BY ALL),
common AS (
  SELECT a.sector_id AS sector_a, b.sector_id AS sector_b, list_has_any(a.found, b.found) AS same_term
  FROM matches a JOIN matches b USING (seq)
), counted AS (
  SELECT a.sector_id AS sector_a, b.sector_id AS sector_b, a.n AS headlines_a, b.n AS headlines_b,
    count(same_term) AS shared, {sql.count_if("same_term")} AS shared_term
  FROM sizes a JOIN sizes b ON a.sector_id < b.sector_id
  LEFT JOIN common c ON c.sector_a = a.sector_id AND c.sector_b = b.sector_id GROUP BY ALL
)
SELECT *, coalesce(shared / nullif(headlines_a + headlines_b - shared, 0), 0) AS jaccard FROM counted"""

ROLLING_DEDUP_48H = f"""
WITH copies AS (SELECT sector_id, {sql.title_key("title")} AS title_key, seq, seen_ts FROM ({MATCHED_HEADLINES}))
SELECT sector_id, seq, title_key, seen_ts,
  coalesce(lead(place) OVER (PARTITION BY sector_id, title_key ORDER BY place), places + 1) - place - 1 AS absorbed
FROM ({sql.throttle_events("copies", "sector_id, title_key", "48 HOURS")})"""

_STORY_ROWS = f"""
WITH keyed AS (
  SELECT seq, seen_ts, {sql.title_key("title")} AS title_key, {sql.normalize_domain("domain")} AS outlet FROM ({HEADLINES})
), gaps AS (
  SELECT *, seen_ts > lag(seen_ts) OVER (PARTITION BY title_key ORDER BY seen_ts, seq) + INTERVAL 48 HOURS AS opens
  FROM keyed WHERE title_key <> ''
), numbered AS (SELECT *, {sql.count_if("opens")} OVER (PARTITION BY title_key ORDER BY seen_ts, seq) AS story
FROM gaps)
SELECT *, first_value(seq) OVER own AS first_seq, first_value(seen_ts) OVER own AS started,
  first_value(outlet) OVER own AS first_outlet
FROM numbered WINDOW own AS (PARTITION BY title_key, story ORDER BY seen_ts, seq)"""

STORY_SYNDICATION = f"""
SELECT first_seq, title_key, started, max(seen_ts) AS ended, first_outlet, count(*) AS copies,
  count(DISTINCT nullif(outlet, '')) AS outlets
FROM ({_STORY_ROWS}) GROUP BY ALL"""

SOURCE_LEAD_LAG = f"""
WITH appearances AS (
  SELECT first_outlet AS leader, outlet AS follower, (epoch_us(min(seen_ts)) - epoch_us(started)) / 6e7 AS minutes_late,
    count(*) OVER (PARTITION BY outlet) AS all_stories
  FROM ({_STORY_ROWS}) WHERE outlet <> '' GROUP BY first_seq, first_outlet, outlet, started
)
SELECT leader, follower, count(*) AS stories, median(minutes_late) AS median_lag_minutes,
  count(*) / max(all_stories) AS follower_share
FROM appearances WHERE leader NOT IN ('', follower) GROUP BY ALL HAVING count(*) >= 2"""

_VARIANT_ROWS = f"""
SELECT *, first_value(seq) OVER (PARTITION BY tokens ORDER BY seen_ts, seq) AS variant
FROM (SELECT seq, seen_ts, list_sort(list_distinct({sql.tokenize("title")})) AS tokens FROM ({HEADLINES}))
WHERE len(tokens) >= 5"""

NEAR_DUPLICATE_HEADLINES = f"""
WITH variants AS MATERIALIZED (SELECT * FROM ({_VARIANT_ROWS}) WHERE seq = variant),
compared AS (
  SELECT a.seq AS seq_a, b.seq AS seq_b, len(list_intersect(a.tokens, b.tokens)) AS shared,
    len(a.tokens) + len(b.tokens) AS total
  FROM variants a JOIN variants b ON b.seen_ts BETWEEN a.seen_ts - INTERVAL 72 HOURS AND a.seen_ts + INTERVAL 72 HOURS
  WHERE a.seq < b.seq
)
SELECT seq_a, seq_b, shared / (total - shared) AS similarity FROM compared WHERE 9 * shared >= 4 * total"""

STORY_CLUSTERS = f"""
WITH ties AS MATERIALIZED (
  SELECT unnest([seq_a, seq_b]) AS a, unnest([seq_b, seq_a]) AS b FROM ({NEAR_DUPLICATE_HEADLINES})
)
SELECT seq, min(seq) OVER story AS story_id, count(*) OVER story AS headlines,
  count(DISTINCT variant) OVER story AS variants
FROM ({_VARIANT_ROWS}) LEFT JOIN ({sql.connected_components("ties")}) ON node = variant
WINDOW story AS (PARTITION BY coalesce(root, variant))"""

# Tie-breaking between equally similar precedents is unspecified, so list every candidate with its similarity.
DEAL_SIMILARITIES = f"""
WITH deals AS MATERIALIZED (SELECT * FROM ({RELEVANT_ARTICLES}) WHERE tipo IN ('M&A', 'Captação', 'IPO')),
held AS (SELECT sector_id, seq, tipo, date, unnest(list_distinct({sql.tokenize("title")})) AS word FROM deals),
weighed AS (SELECT *, ln((SELECT count(*) FROM deals) / count(*) OVER (PARTITION BY word)) AS weight FROM held),
scaled AS MATERIALIZED (
  SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY sector_id, seq)) AS unit FROM weighed WHERE weight > 0
)
SELECT sector_id, a.seq, b.seq AS match_seq, sum(a.unit * b.unit) AS similarity
FROM scaled a JOIN scaled b USING (sector_id, tipo, word)
WHERE {sql.age_between("a.date", 1, 30)} AND {sql.TODAY} - b.date > 30 GROUP BY ALL"""
