"""Results of the corpus queries stated in DuckDB SQL, over a view ``documents``. The tests compare the two."""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang,
    regexp_extract_all(unnest(regexp_split_to_array(
      translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
  FROM documents
), counts AS MATERIALIZED (
  SELECT lang, words, count(*) AS f
  FROM (
    SELECT lang, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
    FROM pieces, range(1, 5) sizes(size)
  )
  GROUP BY ALL
), totals AS (
  SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang
), candidates AS (
  SELECT * FROM counts WHERE len(words) > 1 AND f >= 30
), parts AS (
  SELECT lang, words[i:j] AS words, f
  FROM candidates, range(1, 5) firsts(i), range(1, 5) lasts(j)
  WHERE i < j AND j <= len(words) AND j - i + 1 < len(words)
), weakest AS (
  SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.f AS a, head.f AS l, tail.f AS r,
    (2000000 * c.f::HUGEINT // (head.f + tail.f))::BIGINT AS score
  FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
  JOIN counts head ON head.lang = c.lang AND head.words = c.words[:c.k]
  JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[c.k + 1:]
  WHERE NOT EXISTS (FROM parts p WHERE p.lang = c.lang AND p.words = c.words AND 100 * p.f >= 80 * c.f)
  QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, c.k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
  phrase, a, l, r, n, score
FROM weakest JOIN totals USING (lang)
QUALIFY rank <= 2000
"""
