"""DuckDB equivalents of the queries in ``llm.queries`` that can be expressed in SQL, written for readability."""

_WORDS_SQL = r"""
    regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+')"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE
    sets AS (
        SELECT doc_id, list_sort(list_distinct([
            array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, sign(len(words)) + 1))
        ])) AS shingles
        FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents)),
    postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS (
        SELECT a.doc_id AS here, b.doc_id AS there FROM postings a JOIN postings b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, there FROM reached JOIN links ON other = here)
    SELECT doc_id, len(shingles) AS n_shingles, component_id,
        if(n_shingles = 0, doc_id, min(doc_id) OVER (PARTITION BY shingles)) AS copy_of
    FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)"""

DEDUPLICATED_LINES = r"""
    WITH lines AS (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
    worded AS (
        SELECT *, lead(line) OVER (PARTITION BY doc_id ORDER BY number) AS next_line,
            regexp_matches(line, '[^\x20\x09-\x0D][\x20\x09-\x0D]+[^\x20\x09-\x0D]')
                AND count(*) OVER (PARTITION BY line) >= 10 AS is_boilerplate
        FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')),
    copies AS (
        SELECT *,
            (length(line) >= 30 OR is_boilerplate)
                AND row_number() OVER (PARTITION BY line ORDER BY doc_id, number) > 1 AS alone,
            next_line IS NOT NULL
                AND row_number() OVER (PARTITION BY line, next_line ORDER BY doc_id, number) > 1 AS with_next
        FROM worded),
    verdicts AS (
        SELECT doc_id, number,
            alone OR with_next OR lag(with_next, 1, false) OVER (PARTITION BY doc_id ORDER BY number) AS is_copy
        FROM copies),
    marked AS (
        SELECT *, coalesce(
            last_value(is_copy IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY number)
            AND last_value(is_copy IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY number DESC), false) AS goes
        FROM lines LEFT JOIN verdicts USING (doc_id, number)),
    cleaned AS (
        SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), '') AS text,
            count(*) FILTER (goes) AS n
        FROM marked GROUP BY doc_id)
    SELECT doc_id, cleaned.text, lang, source, if(n > 0, length(cleaned.text), n_chars) AS n_chars,
        coalesce(n, 0) AS n_removed_lines
    FROM documents LEFT JOIN cleaned USING (doc_id)"""
