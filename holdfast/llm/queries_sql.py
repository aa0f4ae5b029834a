"""Independent DuckDB SQL reference implementations of the exact parts of the corpus queries."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_A_TO_Z = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

REPEATED_PASSAGES = f"""
WITH split AS (SELECT doc_id, {_WORDS} AS words FROM documents),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, count(*) OVER ahead AS width, string_agg(word, ' ') OVER ahead AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
repeats AS (
    SELECT doc_id, place, word,
        width = 20 AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS again
    FROM windows),
judged AS (
    SELECT *, bool_or(again) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone
    FROM repeats)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

# DuckDB has no CRC-32 function, so the caller supplies the held-out ids in the ``held_out`` table.
UNIGRAM_SCORES = f"""
WITH lowered AS (SELECT doc_id, translate(text, {_A_TO_Z}) AS text FROM documents),
tokens AS (SELECT doc_id, unnest(list_append({_WORDS}, ' ')) AS token FROM lowered),
counts AS (
    SELECT token, count(*) AS c FROM tokens ANTI JOIN held_out USING (doc_id) GROUP BY token),
totals AS (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.1) / (n + 0.1 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, n
"""

COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        unnest(regexp_split_to_array(translate(text, {_A_TO_Z}), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents),
split AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
windows AS (
    SELECT lang, unnest([words[i:i + k - 1] FOR i IN range(1, len(words) - k + 2)]) AS words
    FROM split, range(1, 4) AS lengths(k)),
counts AS (SELECT lang, words, count(*) AS f FROM windows GROUP BY ALL),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang),
candidates AS (SELECT lang, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 10),
cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM candidates c
    WHERE NOT EXISTS (
        FROM (SELECT lang, a, unnest([words[1:2], words[2:3]]) AS inner_words
              FROM candidates WHERE len(words) = 3) longer
        WHERE longer.lang = c.lang AND inner_words = c.words AND 100 * longer.a >= 50 * c.a)),
scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, head.f AS l, tail.f AS r,
        (1000000::HUGEINT * a * a // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[1:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
QUALIFY rank <= 2000
"""

SOURCE_DIVERGENCE = rf"""
WITH docs AS (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang,
        coalesce(source, '') AS source, translate(text, {_A_TO_Z}) AS text
    FROM documents),
uses AS (
    SELECT row_no, lang, source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs),
kept AS (
    SELECT lang, term, count(*) + 2 AS c FROM uses
    GROUP BY ALL HAVING count(DISTINCT row_no) >= 10),
overall AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * c // sum(c) OVER (PARTITION BY lang) AS q
    FROM kept),
sources AS (SELECT DISTINCT lang, source FROM docs),
cells AS (
    SELECT lang, source, term, q, count(row_no) + 2 AS c
    FROM sources JOIN overall USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL),
shares AS (
    SELECT *, 1 + 1000000000::HUGEINT * c // sum(c) OVER (PARTITION BY lang, source) AS p
    FROM cells),
gaps AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS gap
    FROM shares a JOIN shares b USING (lang, term)
    GROUP BY ALL),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(gap, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN gaps USING (lang, source, item)
    WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM shares WHERE c > 2 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 10
"""
