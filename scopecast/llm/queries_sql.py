"""DuckDB SQL reference implementations of some of the jobs in ``queries``. Document ids must be unique."""

_TEXTS_CTE = r"""
texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
)"""

BOILERPLATE_RESULTS_SQL = rf"""
WITH {_TEXTS_CTE}, lines AS (
    SELECT *, regexp_extract_all(translate(lower(line), '123456789', '000000000'), '[^\x20\x09-\x0D]+') AS folded
    FROM (
        SELECT doc_id, source, md5(text) AS content, unnest(string_split(text, chr(10))) AS line,
            generate_subscripts(string_split(text, chr(10)), 1) - 1 AS line_no
        FROM texts
    )
    WHERE len(folded) > 0
), hosts AS (
    SELECT source, count(DISTINCT text) AS on_host FROM texts WHERE len(words) > 0 GROUP BY source
), judged_lines AS (
    SELECT lines.*, count(DISTINCT content) OVER (PARTITION BY lines.source, folded) AS n_documents,
        n_documents > 10 OR (n_documents >= 3 AND n_documents > on_host / 2) AS removed
    FROM lines JOIN hosts ON lines.source IS NOT DISTINCT FROM hosts.source
), by_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup, count_if(removed) AS n_lines_lost,
        sum(len(folded)) FILTER (removed) AS n_lost
    FROM judged_lines GROUP BY doc_id
), repeated_windows AS (
    SELECT doc_id, place
    FROM (
        SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
            unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS three
        FROM texts
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), by_windows AS (
    SELECT doc_id, count(DISTINCT place + shift) AS n_repeat FROM repeated_windows, range(3) AS shifts(shift) GROUP BY 1
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    coalesce(n_dup, 0) AS n_dup_lines, coalesce(n_repeat, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND NOT coalesce(n_words - n_lost < 25 OR 2 * n_lost > n_words, false) AS kept,
    CAST(coalesce(n_lines_lost, 0) AS INT) AS n_removed_lines, CAST(coalesce(n_lost, 0) AS BIGINT) AS n_removed_words,
    coalesce(n_words - n_lost < 25 OR 2 * n_lost > n_words, false) AS depleted
FROM texts LEFT JOIN by_lines USING (doc_id) LEFT JOIN by_windows USING (doc_id)
"""

EXACT_DUPLICATES_SQL = rf"""
WITH {_TEXTS_CTE}
SELECT doc_id, first_value(doc_id) OVER (equal ORDER BY length(text) DESC, doc_id) AS keep_id,
    count(*) OVER equal AS group_size, keep_id = doc_id AS kept, sha256(normalised) AS text_sha256
FROM (SELECT *, regexp_replace(text, '[\x20\x09-\x0D]', '', 'g') AS normalised FROM texts)
WINDOW equal AS (PARTITION BY normalised)
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE {_TEXTS_CTE}, shingles AS (
    SELECT DISTINCT doc_id, translate(three, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
    FROM (
        SELECT doc_id,
            unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS three
        FROM texts WHERE len(words) > 0
    )
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized AS one JOIN sized AS other ON one.shingle = other.shingle AND one.doc_id != other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM texts
    UNION SELECT reached.doc_id, links.other_id FROM reached JOIN links ON reached.other_id = links.doc_id
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(other_id) AS component_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached GROUP BY doc_id
"""
