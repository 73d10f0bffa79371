"""Brute-force reference implementations of the ``queries`` that can be expressed in plain DuckDB SQL."""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER down AS last_line,
           [content, lead(content) OVER down, lead(content, 2) OVER down] AS contents
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines)
    WHERE content <> ''
    WINDOW down AS (PARTITION BY doc_id ORDER BY number)),
removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS number, true AS is_removed
    FROM (SELECT * FROM windows WHERE last_line IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1))
SELECT doc_id,
       if(count(line) = 0, NULL, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_removed IS NULL), ''))
       AS text,
       count(is_removed)::INT AS removed_lines
FROM (SELECT doc_id FROM documents) LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, number)
GROUP BY doc_id
"""


def _build_shingles_sql(table: str, key: str) -> str:
    return rf"""
    SELECT DISTINCT {key}, array_to_string(words[place:place + 4], ' ') AS shingle
    FROM (SELECT *, unnest(generate_series(1, len(words) - 4)) AS place
          FROM (SELECT {key}, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM {table}))"""


# Only covers benchmark items with at least five words.
BENCHMARK_LEAKS = f"""
SELECT doc_id, item_id, count(*)::INT AS shared_shingles, item_shingles, count(*) / item_shingles AS containment
FROM (SELECT *, (count(*) OVER (PARTITION BY item_id))::INT AS item_shingles FROM ({_build_shingles_sql("benchmark", "item_id")}))
JOIN ({_build_shingles_sql("documents", "doc_id")}) USING (shingle)
GROUP BY doc_id, item_id, item_shingles
HAVING containment >= 0.8
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM (SELECT asking.vec_id AS query_id, other.vec_id, list_dot_product(asking.vector, other.vector)::BIGINT AS score
      FROM vectors asking JOIN vectors other ON asking.vec_id <> other.vec_id
      WHERE asking.vec_id % 50 = 0)
QUALIFY rank <= 5
"""
