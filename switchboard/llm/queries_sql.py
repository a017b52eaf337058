"""Reference SQL of the corpus jobs that SQL can express, run by DuckDB over the same tables."""

# Distances between the sources of each language and the terms each source prefers, in exact arithmetic.
SOURCE_DISTANCES_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(text, '') AS text, coalesce(lang, '') AS lang, coalesce(source, '') AS source FROM documents
), found AS (
  SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS raw FROM docs
), occurrences AS (
  SELECT doc, lang, source, translate(raw, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term FROM found
), kept AS (
  SELECT lang, term, count(*)::HUGEINT AS c FROM occurrences GROUP BY ALL HAVING count(DISTINCT doc) >= 3
), groups AS (
  SELECT DISTINCT lang, source FROM docs
), counts AS (
  SELECT lang, source, term, count(*)::HUGEINT AS c FROM occurrences SEMI JOIN kept USING (lang, term) GROUP BY ALL
), every AS (
  SELECT g.lang, g.source, k.term, coalesce(x.c, 0) AS c, k.c AS lang_c, count(*) OVER w AS v, sum(coalesce(x.c, 0)) OVER w AS n, sum(k.c) OVER w AS lang_n
  FROM groups g JOIN kept k USING (lang) LEFT JOIN counts x USING (lang, source, term)
  WINDOW w AS (PARTITION BY g.lang, g.source)
), weights AS (
  SELECT lang, source, term, c, (1 + 1000000000 * (c + 1) // (n + v))::HUGEINT AS p, (1 + 1000000000 * (lang_c + 1) // (lang_n + v))::HUGEINT AS q FROM every
), distances AS (
  SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
  FROM weights a JOIN weights b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
), parts AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source LEFT JOIN distances d ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM weights WHERE c > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 200
"""
