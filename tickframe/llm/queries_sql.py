"""DuckDB SQL equivalents of the corpus queries that can be expressed in SQL."""

DOCUMENT_WORDS = r"""
words AS (
    SELECT row_number() OVER () AS entry, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
positions AS (
    SELECT entry, doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS position
    FROM words
)"""


def _ngrams_cte(width: int) -> str:
    return f"""
phrases AS (
    SELECT entry, doc_id, n_words, position, string_agg(word, ' ') OVER (
        PARTITION BY entry ORDER BY position ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING) AS phrase
    FROM positions
)"""


SUBSTRING_DEDUP = f"""
WITH {DOCUMENT_WORDS}, {_ngrams_cte(13)},
repeats AS (
    SELECT entry, position FROM phrases WHERE position + 12 <= n_words
    QUALIFY min(doc_id) OVER (PARTITION BY phrase) < coalesce(doc_id, 9223372036854775807)
),
removed AS (SELECT DISTINCT entry, unnest(range(position, position + 13)) AS position FROM repeats),
kept AS (
    SELECT entry, count(*) AS n_kept, string_agg(word, ' ' ORDER BY position) AS kept_text
    FROM positions ANTI JOIN removed USING (entry, position) GROUP BY entry
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM words LEFT JOIN kept USING (entry)
"""

QUALITY_VERDICTS = rf"""
WITH {DOCUMENT_WORDS}, {_ngrams_cte(3)},
repeats AS (
    SELECT entry, position FROM phrases WHERE position + 2 <= n_words
    QUALIFY count(*) OVER (PARTITION BY entry, phrase) > 1
),
covered AS (
    SELECT entry, count(DISTINCT position) AS n_covered
    FROM (SELECT entry, unnest(range(position, position + 3)) AS position FROM repeats) GROUP BY entry
),
measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           length(regexp_replace(text, '[^\pL\pM]', '', 'g')) AS n_letters,
           len(regexp_extract_all(text, '\p{{Lu}}')) AS n_capitals,
           coalesce(n_covered, 0) AS n_repeat_words,
           list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(length(array_to_string(lines, '')), 0) AS line_chars,
           line_chars - coalesce(length(array_to_string(list_distinct(lines), '')), 0) AS dup_line_chars
    FROM words LEFT JOIN covered USING (entry)
),
ledger AS (
    SELECT *, (n_words < 50)::BIGINT
        + 2 * (100 * n_repeat_words > 50 * n_words)::BIGINT
        + 4 * (100 * n_symbols > 10 * n_words)::BIGINT
        + 8 * (word_chars NOT BETWEEN 2 * n_words AND 15 * n_words)::BIGINT
        + 16 * (100 * n_letters < 60 * word_chars)::BIGINT
        + 32 * (100 * n_capitals > 50 * n_letters)::BIGINT
        + 64 * (100 * dup_line_chars > 30 * line_chars)::BIGINT
        + 128 * (100 * n_dup_lines > 30 * len(lines))::BIGINT
        + 256 * (n_words > 100000)::BIGINT AS failed_rules
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, failed_rules % 4 > 0 AS base_failed,
       failed_rules % 128 = 0 AS kept, failed_rules, '2-standard' AS policy
FROM ledger
"""

SHINGLE_COMPONENTS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
positions AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM words
),
shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (
        SELECT *, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
        FROM positions
    )
    WHERE position = 1 OR position + 4 <= n_words
),
sizes AS (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 75 * (x.n_shingles + y.n_shingles - n)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, sizes.n_shingles
"""

COSINE_COMPONENTS = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
),
links AS MATERIALIZED (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y ON len(x.vector) = len(y.vector)
    WHERE x.vec_id != y.vec_id AND list_cosine_similarity(x.vector, y.vector) >= 0.95
),
reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, b FROM reached JOIN links ON a = other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, min(other) AS component_id,
       vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""
