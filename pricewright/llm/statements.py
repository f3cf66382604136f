"""DuckDB reference queries for validating the output of the corpus jobs on a single machine."""

from __future__ import annotations

from pricewright.llm.quality_rules import STOP_WORDS

_WORDS_CTE = r"""
texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
)
"""


def _build_windows_cte(width: int) -> str:
    """Build a CTE with a sliding window of `width` words at each position, truncated at the end of the document."""
    return f"""
windows AS (
    SELECT doc_id, place, n_words, place + {width - 1} <= n_words AS whole,
           concat_ws(' ', word, {", ".join(f"lead(word, {step}) OVER along" for step in range(1, width))}) AS content
    FROM words
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
)"""


RULE_VERDICTS_SQL = rf"""
WITH {_WORDS_CTE}, {_build_windows_cte(8)},
repeated AS (SELECT doc_id, place FROM windows WHERE whole QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1),
covered AS (SELECT doc_id, count(DISTINCT hit) AS n FROM repeated, range(place, place + 8) AS t(hit) GROUP BY doc_id),
measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words,
           len([1 FOR word IN words IF word IN {(*STOP_WORDS, *map(str.capitalize, STOP_WORDS))}]) AS n_stop_words
    FROM texts LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND word_chars BETWEEN 2 * n_words AND 12 * n_words AND 5 * n_symbols <= n_words
           AND 100 * n_stop_words >= 3 * n_words AND 2 * n_dup_lines <= len(lines)
           AND 10 * len([1 FOR line IN lines IF regexp_matches(line, '^ *[-*•]')]) <= 9 * len(lines)
           AND 2 * len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \r]*$')]) <= len(lines) AS kept
FROM measured
"""

REPEATED_PASSAGES_SQL = f"""
WITH {_WORDS_CTE}, {_build_windows_cte(50)},
repeated AS (SELECT doc_id, place FROM windows WHERE whole QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place, true AS removed FROM repeated)
SELECT doc_id, count(word) AS n_words, count(removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (removed IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN covered USING (doc_id, place)
GROUP BY doc_id
"""

NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE {_WORDS_CTE}, {_build_windows_cte(5)},
shingles AS (
    SELECT doc_id, content FROM windows WHERE whole OR place = 1
    UNION SELECT doc_id, '' FROM texts WHERE len(words) = 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sized AS one JOIN sized AS other ON one.content = other.content AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.n, other.n
    HAVING 5 * count(*) >= 4 * (one.n + other.n - count(*))
),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT partner, origin FROM reached JOIN links USING (doc_id) WHERE origin < partner
)
SELECT doc_id, min(origin) AS class_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached
GROUP BY doc_id
"""

BENCHMARK_HITS_SQL = r"""
WITH everything AS (
    SELECT doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS terms
    FROM (
        SELECT doc_id, text, false AS is_item FROM documents
        UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text, true AS is_item FROM benchmark
    )
),
items AS (SELECT item_id, terms, least(len(terms), 10) AS width FROM everything WHERE is_item AND len(terms) > 0),
phrases AS (
    SELECT item_id, width, unnest([terms[i:i + width - 1] FOR i IN range(1, len(terms) - width + 2)]) AS phrase
    FROM items
),
terms AS (
    SELECT doc_id, unnest(terms) AS term, generate_subscripts(terms, 1) AS place FROM everything WHERE NOT is_item
),
ahead AS (
    SELECT doc_id, place, list(term) OVER onwards AS next_ten
    FROM terms
    WINDOW onwards AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
),
matches AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
    FROM (SELECT *, next_ten[1:width] AS phrase FROM ahead, (SELECT DISTINCT width FROM items))
    JOIN phrases USING (width, phrase)
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS words, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM matches
    GROUP BY doc_id
)
SELECT doc_id, len(terms) AS n_words, coalesce(words, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM everything LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
"""
