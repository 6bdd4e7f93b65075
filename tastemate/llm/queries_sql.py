"""Brute-force DuckDB reference SQL for validating corpus query results on small tables."""

from tastemate.llm.documents import WORD_PATTERN
from tastemate.llm.licenses import LICENSE_NAME_PHRASES

_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL} AS w FROM documents),
windows AS (
    SELECT item_id, least(len(w), 10) AS n,
           unnest([array_to_string(w[i : i + 9], ' ') FOR i IN range(1, greatest(len(w) - 9, 1) + 1)]) AS phrase
    FROM (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS w FROM benchmark) WHERE len(w) > 0),
places AS (
    SELECT row_no, n, unnest(range(1, len(w) - n + 2)) AS i,
           unnest([array_to_string(w[i : i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT n FROM windows)),
hits AS (
    SELECT row_no, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT row_no, item_id, unnest(range(i, i + n)) AS word FROM places JOIN windows USING (phrase, n))
    GROUP BY row_no)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (row_no)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           if(len(w) = 1, w, list_distinct([w[i] || ' ' || w[i + 1] FOR i IN range(1, len(w))])) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '{WORD_PATTERN}') AS w FROM documents)),
elements AS (SELECT row_no, len(shingles) AS n, unnest(shingles) AS shingle FROM docs),
links AS MATERIALIZED (
    SELECT a.row_no AS a, b.row_no AS b FROM elements a JOIN elements b USING (shingle)
    GROUP BY a.row_no, b.row_no, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))),
reached AS (
    SELECT row_no, doc_id AS other FROM docs
    UNION SELECT b, other FROM reached JOIN links ON a = row_no)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM docs JOIN (SELECT row_no, min(other) AS component_id FROM reached GROUP BY row_no) USING (row_no)
"""

QUALITY_MEASURES = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, t, regexp_extract_all(t, '{WORD_PATTERN}') AS w,
           [line FOR line IN string_split(t, chr(10)) IF regexp_matches(line, '{WORD_PATTERN}')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS t FROM documents)),
windows AS (
    SELECT row_no, unnest(range(1, len(w) - 1)) AS i,
           unnest([concat_ws(' ', w[i], w[i + 1], w[i + 2]) FOR i IN range(1, len(w) - 1)]) AS phrase
    FROM docs),
repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1),
covered AS (SELECT row_no, count(DISTINCT i + step) AS n FROM repeated, range(3) steps(step) GROUP BY row_no)
SELECT doc_id, len(w) AS n_words, coalesce(length(array_to_string(w, '')), 0) AS word_chars,
       len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (row_no)
"""

LICENSE_NAMES = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL} AS w FROM documents),
names(phrase, label) AS (VALUES {", ".join(f"({phrase.split()}, '{label}')" for phrase, label in LICENSE_NAME_PHRASES.items())}),
places AS (
    SELECT row_no, label, unnest([i - 1 FOR i IN range(1, len(w) + 1) IF w[i : i + len(phrase) - 1] = phrase]) AS word
    FROM docs, names WHERE list_contains(w, phrase[1]))
SELECT doc_id, len(w) AS n_words, count(word) AS n_base, min(word) AS first_word, max(word) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN places USING (row_no) GROUP BY row_no, doc_id, n_words
"""

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS MATERIALIZED (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w
    FROM (SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array({_LOWER_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)),
counts AS MATERIALIZED (
    SELECT lang, phrase, count(*) AS a
    FROM (SELECT lang, unnest([array_to_string(w[i : i + m - 1], ' ') FOR i IN range(1, len(w) - m + 2)]) AS phrase
          FROM pieces, range(1, 5) lengths(m))
    GROUP BY ALL HAVING a >= 30),
candidates AS MATERIALIZED (SELECT *, string_split(phrase, ' ') AS w FROM counts WHERE contains(phrase, ' ')),
cuts AS (
    SELECT *, unnest(range(1, len(w))) AS k FROM candidates own
    WHERE NOT EXISTS (
        FROM candidates longer
        WHERE longer.lang = own.lang AND len(longer.w) > len(own.w) AND 100 * longer.a >= 80 * own.a
          AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' '))),
scored AS (
    SELECT cuts.lang, cuts.phrase, cuts.a, head.a AS l, tail.a AS r, 2000000 * cuts.a // (l + r) AS score
    FROM cuts JOIN counts head ON head.lang = cuts.lang AND head.phrase = array_to_string(w[: k], ' ')
              JOIN counts tail ON tail.lang = cuts.lang AND tail.phrase = array_to_string(w[k + 1 :], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(len(w))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
