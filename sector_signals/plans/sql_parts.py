"""Shared SQL fragments for the DuckDB reference queries, which assume the default clock.

The reference queries favour simplicity over speed and share no code with the Spark operators.
"""

from sector_signals.clock import Clock

TODAY = "DATE '2026-07-20'"
HORIZON_START = "TIMESTAMP '2026-01-21 06:00:00'"
IN_HORIZON = f"seen_ts >= {HORIZON_START} AND seen_ts < TIMESTAMP '2026-07-20 06:00:00'"
YEAR_AGO = "DATE '2025-07-20'"
EVENT_TYPES = (
    "('M&A', 'Captação', 'IPO', 'Distress', 'Regulatório', 'Resultado', 'Tese')"
)
MONTH_LABELS = "['jan', 'fev', 'mar', 'abr', 'mai', 'jun', 'jul', 'ago', 'set', 'out', 'nov', 'dez']"


def rewrite_for_clock(query: str, clock: Clock) -> str:
    """Rewrite a feed article query so that its horizon, windows and imputed dates use ``clock``."""
    start, end = (
        f"TIMESTAMP '{ts:%Y-%m-%d %H:%M:%S.%f}'"
        for ts in (clock.horizon_start, clock.now)
    )
    rewritten = query.replace(IN_HORIZON, f"seen_ts >= {start} AND seen_ts < {end}")
    return rewritten.replace(TODAY, f"DATE '{clock.today}'").replace(
        "'20260720'", f"'{clock.today:%Y%m%d}'"
    )


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def month(day: str) -> str:
    return f"date_trunc('month', {day})::DATE"


def date_spine(start_date: str, end_date: str, step: str) -> str:
    """Return a subquery with one ``day`` row per ``step`` over the inclusive date range."""
    return f"(SELECT unnest(generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL {step}))::DATE AS day)"


def strip(text: str) -> str:
    whitespace = r"[\t-\r\x1c-\x1f\x85\p{Z}]+"
    return f"regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g')"


def tokenize(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}]+')"


def title_key(title: str) -> str:
    return rf"left(regexp_replace(lower({title}), '[^\p{{L}}\p{{N}}_]', '', 'g'), 60)"


def normalize_domain(domain: str) -> str:
    return rf"regexp_replace(lower(coalesce({domain}, '')), '^www\.', '')"


def normalized_name_set(names: str) -> str:
    normalized = f"list_transform({names}, lambda entry: lower({strip('entry')}))"
    return f"list_sort(list_distinct(list_filter({normalized}, lambda folded: folded <> '')))"


def mark_word_boundaries(text: str) -> str:
    """Lowercase text and delimit its word boundaries, so substring matches between marked strings are whole-word."""
    marked = rf"regexp_replace(lower({text}), '([^\p{{L}}\p{{N}}_])', chr(1) || '\1' || chr(1), 'g')"
    return f"(chr(1) || {marked} || chr(1))"


def parse_seendate(seendate: str) -> str:
    parsed = f"try_strptime(left({seendate}, 15), '%Y%m%dT%H%M%S')"
    is_well_formed = f"regexp_matches({seendate}, '^[0-9]{{8}}T([01][0-9]|2[0-3])[0-9]{{4}}') AND {seendate} NOT LIKE '0000%'"
    return f"CASE WHEN {is_well_formed} THEN {parsed} END"


def fingerprint(title: str, seendate: str) -> str:
    day = f"CASE WHEN regexp_matches({seendate}, '^[0-9]{{8}}') THEN {seendate} ELSE '20260720' END"
    return f"md5({title_key(title)} || '|' || left({day}, 6) || printf('%02d', substr({day}, 7, 2)::INT // 2))"


def try_parse_json(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN ({text})::JSON END"


def json_string(value: str, path: str) -> str:
    return f"CASE WHEN json_type({value}, '{path}') = 'VARCHAR' THEN json_extract_string({value}, '{path}') END"


def json_number(value: str, path: str, sql_type: str) -> str:
    allowed_types = "'BIGINT', 'UBIGINT'" + (
        ", 'DOUBLE'" if sql_type == "DOUBLE" else ""
    )
    number = f"try_cast(json_extract_string({value}, '{path}') AS {sql_type})"
    return (
        f"CASE WHEN json_type({value}, '{path}') IN ({allowed_types}) THEN {number} END"
    )


def json_list(value: str, path: str) -> str:
    return f"CASE WHEN json_type({value}, '{path}') = 'ARRAY' THEN json_extract({value}, '{path}[*]') END"


def round2(value: str) -> str:
    return f"(printf('%.2f', ({value})::DOUBLE)::DOUBLE + 0.0)"


def count_if(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def age_between(day: str, min_days: int, max_days: int) -> str:
    return f"{TODAY} - {day} BETWEEN {min_days} AND {max_days}"


def momentum_aggs(
    in_recent: str = age_between("date", 1, 30),
    in_baseline: str = age_between("date", 31, 120),
    prefix: str = "",
) -> str:
    """Build the count30, avg90, momentum and trend aggregates from the recent and baseline window predicates."""
    baseline_avg = f"greatest(round({count_if(in_baseline)} / 3)::BIGINT, 1)"
    score = round2(f"{count_if(in_recent)} / {baseline_avg} - 1")
    trend = f"CASE WHEN {score} > 0.1::DOUBLE THEN 'up' WHEN {score} < -0.1::DOUBLE THEN 'down' ELSE 'flat' END"
    columns = {
        "count30": count_if(in_recent),
        "avg90": baseline_avg,
        "momentum": score,
        "trend": trend,
    }
    return ", ".join(f"{expr} AS {prefix}{name}" for name, expr in columns.items())


def parse_capital(text: str = "capital_social") -> str:
    is_numeric = rf"regexp_full_match({text}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
    return f"CASE WHEN {is_numeric} AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"


def size_class(porte: str = "porte") -> str:
    normalized = strip(f"lower({porte})")
    return (
        f"CASE WHEN {normalized} IN ('1', '01', 'micro empresa') THEN 'ME' "
        f"WHEN {normalized} IN ('3', '03', 'empresa de pequeno porte') THEN 'EPP' ELSE 'DEMAIS' END"
    )


def throttle_events(events: str, keys: str, cooldown: str) -> str:
    """Throttle events to one per key per ``cooldown``, selecting ``keys``, ``seq``, ``seen_ts``, ``place``, ``places``."""
    return f"""
WITH RECURSIVE timeline AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY seen_ts, seq) AS place,
    count(*) OVER (PARTITION BY {keys}) AS places
  FROM {events}
), successors AS MATERIALIZED (
  SELECT {keys}, a.place, min(b.place) AS next_place
  FROM timeline a JOIN timeline b USING ({keys}) WHERE b.seen_ts >= a.seen_ts + INTERVAL {cooldown} GROUP BY ALL
), chain AS (
  SELECT {keys}, place FROM timeline WHERE place = 1
  UNION ALL
  SELECT {keys}, next_place FROM chain JOIN successors USING ({keys}, place)
)
SELECT {keys}, seq, seen_ts, place, places FROM chain JOIN timeline USING ({keys}, place)"""


def connected_components(edges: str) -> str:
    """Return a query mapping each ``node`` of the symmetric ``edges`` (a, b) to its minimum reachable node, ``root``."""
    return f"""
WITH RECURSIVE reach(node, root) AS (
  SELECT a, a FROM {edges} GROUP BY a HAVING a <= min(b)
  UNION
  SELECT b, root FROM reach JOIN {edges} ON a = node WHERE b > root
)
SELECT node, min(root) AS root FROM reach GROUP BY node"""
