"""DuckDB reference queries that define the expected results of selected corpus jobs."""

COSINE_COMPONENTS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
        AND list_bool_or([x != 0 FOR x IN embedding])
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b
        ON a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.9
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id,
    min(other) = vec_id AS kept
FROM reached
GROUP BY vec_id
"""

TEXTS_WITHOUT_REPEATED_RUNS = r"""
WITH lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents)
), filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(13)) AS body,
        len(regexp_split_to_array(body, '\s+')) AS words
    FROM lines
    WHERE body != ''
), ahead AS (
    SELECT doc_id, number, list(body) OVER onward AS bodies, list(number) OVER onward AS numbers,
        list(words) OVER onward AS sizes
    FROM filled
    WINDOW onward AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), later AS (
    SELECT doc_id, generate_series(number, numbers[n]) AS covered
    FROM (SELECT *, unnest([1, 2, 3]) AS n FROM ahead)
    WHERE len(bodies) >= n AND (n = 3 OR list_sum(sizes[:n]) >= 50)
    QUALIFY row_number() OVER (PARTITION BY bodies[:n] ORDER BY doc_id, number) > 1
), deleted AS (
    SELECT DISTINCT doc_id, unnest(covered) AS number, true AS gone FROM later
), rebuilt AS (
    SELECT doc_id, count(gone) AS removed,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS rest
    FROM lines LEFT JOIN deleted USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, rest AS text, coalesce(removed, 0) AS removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""
