"""DuckDB SQL reference implementations of the queries in ``registry``."""

from sector_signals.plans import sql_parts as sql

_ROWS = """
SELECT *, lpad(cnae_fiscal_principal, 7, '0') AS activity, situacao_cadastral AS status,
  data_inicio_atividade AS opened, data_situacao_cadastral AS status_since, sigla_uf AS uf
FROM establishments"""
_ONCE = f"SELECT DISTINCT * FROM ({_ROWS})"
LATEST_ROWS = (
    f"SELECT * FROM ({_ROWS}) WHERE data = (SELECT max(data) FROM establishments)"
)
LATEST_ONCE = f"SELECT DISTINCT * FROM ({LATEST_ROWS})"
LATEST_COMPANIES = (
    "SELECT * FROM companies WHERE data = (SELECT max(data) FROM companies)"
)
RULED_SECTORS = "SELECT DISTINCT sector_id FROM prefix_rules"
_SNAPSHOTS = """
SELECT data, lag(data) OVER (ORDER BY data) AS prior, lead(data) OVER (ORDER BY data) AS later,
  row_number() OVER (ORDER BY data) AS place
FROM (SELECT DISTINCT data FROM establishments)"""

# ME > EPP > DEMAIS lexicographically, so max() returns the smallest size class.
COMPANY_STATES = f"""
SELECT cnpj_basico, data, max({sql.size_class()}) AS size, max({sql.parse_capital()}) AS capital
FROM companies GROUP BY ALL"""

BUCKETS = f"""
SELECT activity, sector_id, rule_order, code, label
FROM (SELECT DISTINCT activity FROM ({_ROWS})) JOIN prefix_rules ON starts_with(activity, prefix)
QUALIFY row_number() OVER (PARTITION BY activity, sector_id ORDER BY rule_order) = 1"""
MEMBERS = f"SELECT * FROM ({LATEST_ONCE}) JOIN ({BUCKETS}) USING (activity)"

_DEMOGRAPHY = f"""{sql.count_if("status = '2'")} AS ativas, {sql.count_if(f"opened >= {sql.YEAR_AGO}")} AS aberturas,
  {sql.count_if(f"status = '8' AND status_since >= {sql.YEAR_AGO}")} AS baixas"""

REGISTRY_SNAPSHOT_LOAD = f"""
WITH branches AS (
  SELECT 'establishments' AS table_name, data, count(*) AS rows, count(*) - count(DISTINCT establishment_id) AS surplus,
    {sql.count_if("regexp_full_match(cnae_fiscal_principal, '[0-9]{1,6}')")} AS padded_code,
    count(*) - {sql.count_if("regexp_full_match(cnae_fiscal_principal, '[0-9]{1,7}')")} AS bad_code,
    count(*) - {sql.count_if("situacao_cadastral IN ('1', '2', '3', '4', '8')")} AS bad_status,
    count(*) - {sql.count_if("data_inicio_atividade <= data")} AS bad_start,
    {sql.count_if("cnpj_basico NOT IN (SELECT cnpj_basico FROM companies)")} AS no_company
  FROM establishments GROUP BY data
), firms AS (
  SELECT 'companies' AS table_name, data, count(*) AS rows, count(*) - count(DISTINCT cnpj_basico) AS surplus,
    count(*) - count({sql.parse_capital()}) AS bad_capital,
    count(*) - count(*) FILTER ({sql.size_class()} <> 'DEMAIS' OR {sql.strip("lower(porte)")} IN ('5', '05', 'demais'))
      AS unknown_size
  FROM companies GROUP BY data
)
SELECT * FROM branches UNPIVOT (n FOR measure IN (COLUMNS(* EXCLUDE (table_name, data))))
UNION ALL
SELECT * FROM firms UNPIVOT (n FOR measure IN (COLUMNS(* EXCLUDE (table_name, data))))"""

BUCKET_DEMOGRAPHY = f"""
SELECT *, (row_number() OVER (PARTITION BY sector_id ORDER BY ativas DESC, code, label))::INT AS rank
FROM (SELECT sector_id, code, label, {_DEMOGRAPHY}
  FROM ({LATEST_ROWS}) JOIN ({BUCKETS}) USING (activity) GROUP BY ALL)"""

SIZE_CAPITAL_GROUPS = f"""
SELECT sector_id, lower(porte) AS porte, count(*) AS pairs, avg({sql.parse_capital()}) AS mean_capital
FROM ({LATEST_ROWS}) JOIN ({BUCKETS}) USING (activity) JOIN ({LATEST_COMPANIES}) USING (cnpj_basico)
WHERE status = '2' GROUP BY ALL"""

_SHARES = ", ".join(
    sql.round2(
        f"coalesce(sum(g.pairs) FILTER ({sql.size_class()} = '{size}') / sum(g.pairs), 0)"
    )
    + f" AS share_{size.lower()}"
    for size in ("ME", "EPP", "DEMAIS")
)

SIZE_CAPITAL_PROFILE = f"""
SELECT sector_id, coalesce(sum(g.pairs), 0)::BIGINT AS pairs, {_SHARES},
  coalesce(round_even(sum(mean_capital * g.pairs) / sum(g.pairs) FILTER (mean_capital IS NOT NULL), 0), 0)::BIGINT
    AS capital_medio
FROM ({RULED_SECTORS}) LEFT JOIN ({SIZE_CAPITAL_GROUPS}) g USING (sector_id) GROUP BY sector_id"""

SNAPSHOT_PROVENANCE = f"""
SELECT 'RFB/CNPJ · ' || coalesce({sql.MONTH_LABELS}[month(max(data))] || '/' || year(max(data)), 'n.d.') AS fonte
FROM establishments"""

SECTOR_STRUCTURE = f"""
WITH totals AS (
  SELECT sector_id, sum(ativas) AS ativas, sum(aberturas) AS aberturas, sum(baixas) AS baixas,
    list(code ORDER BY rank) AS codes
  FROM ({BUCKET_DEMOGRAPHY}) GROUP BY sector_id
)
SELECT sector_id, ({SNAPSHOT_PROVENANCE}) AS fonte, coalesce(ativas, 0)::BIGINT AS ativas,
  coalesce(aberturas, 0)::BIGINT AS aberturas12m, coalesce(baixas, 0)::BIGINT AS baixas12m,
  capital_medio, share_me, share_epp, share_demais, coalesce(codes, []) AS cnae_codes
FROM ({SIZE_CAPITAL_PROFILE}) LEFT JOIN totals USING (sector_id)"""

STRUCTURE_HISTORY = f"""
WITH cells AS (
  SELECT sector_id, data, (SELECT max(c.data) FROM companies c WHERE c.data <= s.data) AS company_data
  FROM ({RULED_SECTORS}), ({_SNAPSHOTS}) s
), counted AS (
  SELECT sector_id, cells.data, company_data, {sql.count_if("status = '2'")} AS ativas,
    {sql.count_if("opened BETWEEN cells.data - INTERVAL 12 MONTHS AND cells.data")} AS aberturas12m,
    {sql.count_if("status = '8' AND status_since BETWEEN cells.data - INTERVAL 12 MONTHS AND cells.data")} AS baixas12m,
    {sql.count_if("status = '2' AND size <> 'DEMAIS'")} AS small
  FROM cells LEFT JOIN (FROM ({_ONCE}) JOIN ({BUCKETS}) USING (activity)) e USING (sector_id, data)
  LEFT JOIN ({COMPANY_STATES}) c ON c.cnpj_basico = e.cnpj_basico AND c.data = company_data GROUP BY ALL
)
SELECT sector_id, data, ativas, aberturas12m, baixas12m,
  ativas - lag(ativas) OVER (PARTITION BY sector_id ORDER BY data) AS ativas_change, company_data,
  CASE WHEN company_data IS NOT NULL THEN small END AS small
FROM counted"""

SNAPSHOT_CHANGES = f"""
WITH former AS (SELECT * FROM ({_ONCE}) WHERE data = (SELECT max(prior) FROM ({_SNAPSHOTS})))
SELECT establishment_id, coalesce(n.cnpj_basico, o.cnpj_basico) AS cnpj_basico,
  CASE WHEN o.data IS NULL THEN 'added' WHEN n.data IS NULL THEN 'removed' ELSE 'changed' END AS change,
  o.status AS old_status, n.status AS new_status, o.activity AS old_code, n.activity AS new_code,
  o.uf AS old_uf, n.uf AS new_uf
FROM former o FULL JOIN ({LATEST_ONCE}) n USING (establishment_id)
WHERE o.data IS NULL OR n.data IS NULL OR o.status IS DISTINCT FROM n.status
  OR o.activity IS DISTINCT FROM n.activity OR o.uf IS DISTINCT FROM n.uf"""

ESTABLISHMENT_VERSIONS = f"""
WITH runs AS (
  SELECT *, place - row_number() OVER (PARTITION BY establishment_id, status, activity ORDER BY data) AS run
  FROM ({_ONCE}) JOIN ({_SNAPSHOTS}) USING (data)
)
SELECT establishment_id, (row_number() OVER (PARTITION BY establishment_id ORDER BY min(data)))::INT AS version,
  status, activity AS code, min(data) AS valid_from, last(later ORDER BY data) AS valid_to
FROM runs GROUP BY establishment_id, status, activity, run"""

ACTIVE_BASE_BRIDGE = f"""
WITH states AS MATERIALIZED ({_ONCE}),
active AS (SELECT establishment_id, sector_id, data FROM states JOIN ({BUCKETS}) USING (activity) WHERE status = '2'),
steps AS (SELECT sector_id, data, prior FROM ({RULED_SECTORS}), ({_SNAPSHOTS}) WHERE prior IS NOT NULL),
sides AS (
  SELECT s.*, establishment_id, bool_or(a.data = prior) AS was_in, bool_or(a.data = s.data) AS is_in
  FROM steps s LEFT JOIN active a ON a.sector_id = s.sector_id AND a.data IN (s.data, prior) GROUP BY ALL
), moves AS (
  SELECT s.*, CASE WHEN NOT was_in AND o.data IS NULL THEN 'appeared'
    WHEN NOT was_in AND o.status IS DISTINCT FROM '2' THEN 'reactivated' WHEN NOT was_in THEN 'recoded_in'
    WHEN NOT is_in AND n.data IS NULL THEN 'vanished' WHEN NOT is_in AND n.status = '8' THEN 'closed'
    WHEN NOT is_in AND n.status IS DISTINCT FROM '2' THEN 'inactive' WHEN NOT is_in THEN 'recoded_out' END AS cause
  FROM sides s LEFT JOIN states o ON o.establishment_id = s.establishment_id AND o.data = s.prior
  LEFT JOIN states n ON n.establishment_id = s.establishment_id AND n.data = s.data
)
SELECT sector_id, data, {sql.count_if("was_in")} AS opening, {sql.count_if("cause = 'appeared'")} AS appeared,
  {sql.count_if("cause = 'reactivated'")} AS reactivated, {sql.count_if("cause = 'recoded_in'")} AS recoded_in,
  {sql.count_if("cause = 'vanished'")} AS vanished, {sql.count_if("cause = 'closed'")} AS closed,
  {sql.count_if("cause = 'inactive'")} AS inactive, {sql.count_if("cause = 'recoded_out'")} AS recoded_out,
  {sql.count_if("is_in")} AS closing
FROM moves GROUP BY ALL"""

COMPANY_CHANGES = f"""
WITH steps AS (
  SELECT cnpj_basico, data, lag(data) OVER own AS previous_data, lag(size) OVER own AS old_size, size AS new_size,
    lag(capital) OVER own AS old_capital, capital AS new_capital
  FROM ({COMPANY_STATES}) WINDOW own AS (PARTITION BY cnpj_basico ORDER BY data)
)
SELECT *, CASE WHEN old_capital > 0 THEN new_capital / old_capital - 1 END AS growth FROM steps
WHERE old_size <> new_size OR old_capital <> new_capital"""

OPENINGS_CLOSURES_SERIES = f"""
WITH lives AS (
  SELECT sector_id, {sql.month("opened")} AS born, CASE WHEN status = '8' THEN {sql.month("status_since")} END AS gone
  FROM ({MEMBERS})
)
SELECT sector_id, day AS month, {sql.count_if("born = day")} AS aberturas, {sql.count_if("gone = day")} AS baixas,
  {sql.count_if("born BETWEEN day - INTERVAL 11 MONTHS AND day")}
    - {sql.count_if("gone BETWEEN day - INTERVAL 11 MONTHS AND day")} AS net12m
FROM (FROM ({RULED_SECTORS}), {sql.date_spine("2021-08-01", "2026-07-01", "1 MONTH")})
LEFT JOIN lives USING (sector_id) GROUP BY sector_id, day"""

SURVIVAL_CURVES = f"""
WITH lives AS (SELECT *, CASE WHEN status = '8' THEN status_since ELSE data END - opened AS lived FROM ({MEMBERS})),
ages AS (
  SELECT sector_id, (lived // 365)::INT AS age, count(*) AS n, {sql.count_if("status = '8'")} AS closed
  FROM lives WHERE lived >= 0 GROUP BY ALL
), risks AS (
  SELECT sector_id, age, (sum(n) OVER (PARTITION BY sector_id ORDER BY age DESC))::BIGINT AS at_risk, closed FROM ages
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY sector_id ORDER BY age) AS survival FROM risks"""

MARKET_CONCENTRATION = f"""
WITH placed AS (
  SELECT sector_id, code, unnest([coalesce(uf, ''), 'all']) AS uf, cnpj_basico FROM ({MEMBERS}) WHERE status = '2'
), ranked AS (
  SELECT *, n / sum(n) OVER (PARTITION BY sector_id, code, uf) AS part,
    row_number() OVER (PARTITION BY sector_id, code, uf ORDER BY n DESC) AS place
  FROM (SELECT *, count(*) AS n FROM placed GROUP BY ALL)
)
SELECT sector_id, code, uf, sum(n)::BIGINT AS ativas, count(*) AS firms, sum(part * part) AS hhi,
  sum(part) FILTER (place <= 4) AS top4_share
FROM ranked GROUP BY ALL"""

TOP_CHAINS = f"""
WITH chains AS (
  SELECT sector_id, cnpj_basico, count(*) AS ativas, count(DISTINCT uf) AS states,
    {sql.count_if(f"opened >= {sql.YEAR_AGO}")} AS opened12m
  FROM ({MEMBERS}) WHERE status = '2' GROUP BY ALL
), legal AS (SELECT cnpj_basico, min(razao_social) AS razao_social FROM ({LATEST_COMPANIES}) GROUP BY ALL)
SELECT sector_id, (row_number() OVER (PARTITION BY sector_id ORDER BY ativas DESC, cnpj_basico))::INT AS rank,
  cnpj_basico, razao_social, ativas, states, opened12m, ativas / sum(ativas) OVER (PARTITION BY sector_id) AS share
FROM chains LEFT JOIN legal USING (cnpj_basico) QUALIFY rank <= 20"""

REGIONAL_SPECIALISATION = f"""
WITH located AS MATERIALIZED (SELECT * FROM ({LATEST_ONCE}) WHERE status = '2' AND uf IS NOT NULL),
cells AS (SELECT sector_id, uf, count(*) AS n FROM located JOIN ({BUCKETS}) USING (activity) GROUP BY ALL),
national AS (SELECT sector_id, sum(n) / (SELECT count(*) FROM located) AS part FROM cells GROUP BY sector_id),
states AS (SELECT uf, count(*) AS state_ativas FROM located GROUP BY uf)
SELECT sector_id, uf, coalesce(n, 0) AS ativas, state_ativas, coalesce(n, 0) / state_ativas / part AS location_quotient
FROM (FROM national, states) LEFT JOIN cells USING (sector_id, uf)"""

LATEST_COMPANY_STATES = (
    f"SELECT * FROM ({COMPANY_STATES}) WHERE data = (SELECT max(data) FROM companies)"
)

CAPITAL_PERCENTILES = f"""
SELECT sector_id, count(*) AS firms, count(capital) AS with_capital, avg(capital) AS mean,
  quantile_cont(capital, 0.25) AS p25, quantile_cont(capital, 0.5) AS p50, quantile_cont(capital, 0.75) AS p75,
  quantile_cont(capital, 0.99) AS p99
FROM (SELECT DISTINCT sector_id, cnpj_basico FROM ({MEMBERS}) WHERE status = '2')
LEFT JOIN ({LATEST_COMPANY_STATES}) USING (cnpj_basico) GROUP BY sector_id"""

# Sorted capital values whose quantiles are estimated by capital_quantiles_approx.
CAPITALS_BY_SIZE = f"""
SELECT data, size, list(capital ORDER BY capital) AS capitals
FROM (SELECT data, unnest([{sql.size_class()}, 'all']) AS size, {sql.parse_capital()} AS capital FROM companies)
WHERE capital IS NOT NULL GROUP BY ALL"""

ACTIVITY_ROLLUP = f"""
WITH coded AS (
  SELECT *, CASE WHEN regexp_full_match(activity, '[0-9]+') THEN activity ELSE '???????' END AS code,
    unnest([0, 2, 3, 4, 7]) AS level
  FROM ({LATEST_ONCE})
)
SELECT level, prefix, ativas, active_firms, aberturas, baixas FROM (
  SELECT level, left(code, level) AS prefix, count(DISTINCT cnpj_basico) FILTER (status = '2') AS active_firms,
    {_DEMOGRAPHY}
  FROM coded GROUP BY ALL
)"""

SECONDARY_ACTIVITY_REACH = f"""
WITH direct AS (SELECT sector_id, establishment_id, cnpj_basico FROM ({MEMBERS}) WHERE status = '2'),
entries AS (SELECT *, unnest(string_split(cnae_fiscal_secundaria, ',')) AS entry
  FROM ({LATEST_ONCE}) WHERE status = '2'),
indirect AS (
  SELECT sector_id, establishment_id, cnpj_basico
  FROM entries JOIN prefix_rules ON trim(entry, ' ') <> '' AND starts_with(lpad(trim(entry, ' '), 7, '0'), prefix)
  EXCEPT SELECT * FROM direct
), newcomers AS (SELECT sector_id, cnpj_basico FROM indirect EXCEPT SELECT sector_id, cnpj_basico FROM direct)
SELECT sector_id, (SELECT count(*) FROM direct t WHERE t.sector_id = s.sector_id) AS main,
  (SELECT count(*) FROM indirect t WHERE t.sector_id = s.sector_id) AS secondary_only,
  (SELECT count(*) FROM newcomers t WHERE t.sector_id = s.sector_id) AS new_firms
FROM ({RULED_SECTORS}) s"""

PREFIX_RULE_AUDIT = f"""
WITH found AS (
  SELECT sector_id, rule_order, rule_order = min(rule_order) OVER (PARTITION BY establishment_id, sector_id) AS wins,
    count(DISTINCT sector_id) OVER (PARTITION BY establishment_id) > 1 AS contested
  FROM ({LATEST_ONCE}) JOIN prefix_rules ON starts_with(activity, prefix)
), counted AS (
  SELECT sector_id, rule_order, prefix, count(wins) AS "matched", {sql.count_if("wins")} AS won,
    {sql.count_if("contested")} AS shared
  FROM prefix_rules LEFT JOIN found USING (sector_id, rule_order) GROUP BY ALL
)
SELECT *, CASE WHEN "matched" = 0 THEN 'unused' WHEN won = 0 THEN 'shadowed' WHEN won < "matched" THEN 'partial'
               ELSE 'ok' END AS verdict
FROM counted"""
