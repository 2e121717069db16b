"""DuckDB reference SQL for the anagram queries."""


def tokenize_sql(table: str, column: str) -> str:
    return rf"""
    SELECT * EXCLUDE (found), generate_subscripts(found, 1) - 1 AS token_no, unnest(found) AS word
    FROM (
        SELECT * EXCLUDE ({column}), regexp_extract_all({column}, '[^ \t\n\r\f]+') AS found
        FROM {table}
    )"""


def ranked_groups_sql(tokens_sql: str) -> str:
    return f"""
    SELECT anagram_key, row_number() OVER (ORDER BY count(*) DESC, anagram_key) AS group_no,
           count(*) AS group_size, string_agg(word, ' ' ORDER BY word) AS words
    FROM ({tokens_sql}) GROUP BY anagram_key"""


KEY_OF_WORD = "array_to_string(list_sort(regexp_extract_all(word, '(?s).')), '')"
CORPUS_TOKENS = f"SELECT *, {KEY_OF_WORD} AS anagram_key FROM ({tokenize_sql('corpus_lines', 'line')})"
DOCUMENT_TOKENS = (
    f"SELECT *, {KEY_OF_WORD} AS anagram_key FROM ({tokenize_sql('documents', 'text')})"
)

DOCUMENT_ANAGRAM_GROUPS = ranked_groups_sql(DOCUMENT_TOKENS)

ANAGRAM_SORT_JOB = f"""
SELECT anagram_key, count(*) AS group_size, rank() OVER (ORDER BY count(*) DESC) AS size_rank,
       string_agg(word || chr(9), '' ORDER BY word) AS line
FROM ({CORPUS_TOKENS}) GROUP BY anagram_key
"""

MERGE_ANAGRAM_INDEX = f"""
SELECT word, anagram_key, count(doc_id) AS n_before, count(*) AS n_after
FROM (({DOCUMENT_TOKENS}) UNION ALL BY NAME ({CORPUS_TOKENS})) GROUP BY word, anagram_key
"""

KEYED_TOKENS = f"SELECT line_id, token_no, word, anagram_key FROM ({CORPUS_TOKENS})"

ANAGRAM_GROUP_SIZES = f"""
SELECT anagram_key, count(*) AS group_size, count(DISTINCT word) AS n_words,
       count(DISTINCT file_name) AS n_files, first(word ORDER BY n DESC, word) AS top_word
FROM (SELECT *, count(*) OVER (PARTITION BY word) AS n FROM ({CORPUS_TOKENS}))
GROUP BY anagram_key
"""

# DuckDB lowercases one character at a time, so apply the Greek final sigma rule first.
DISTINCT_ANAGRAM_SETS = rf"""
WITH lowered AS (
    SELECT lower(regexp_replace(word, '([\p{{Lu}}\p{{Ll}}])Σ(\P{{L}}*)$', '\1ς\2')) AS token
    FROM ({tokenize_sql("corpus_lines", "line")})
), plain AS (SELECT regexp_replace(token, '\P{{L}}', '', 'g') AS word FROM lowered)
SELECT {KEY_OF_WORD} AS anagram_key, count(DISTINCT word) AS n_words,
       string_agg(DISTINCT word, ' ' ORDER BY word) AS words, count(*) AS n_occurrences
FROM plain WHERE word <> '' GROUP BY anagram_key HAVING n_words >= 2
"""

TOP_ANAGRAM_GROUPS_BY_FILE = f"""
SELECT file_name,
       row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, anagram_key)::INT AS place,
       anagram_key, count(*) AS group_size,
       count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS token_share
FROM ({CORPUS_TOKENS}) GROUP BY file_name, anagram_key QUALIFY place <= 10
"""

VERTEX_WORD_ANAGRAM_LOOKUP = f"""
WITH asked AS (
    SELECT DISTINCT word, {KEY_OF_WORD} AS anagram_key
    FROM (SELECT unnest(words) AS word FROM graph_vertices) WHERE word <> ''
), counts AS (SELECT anagram_key, word, count(*) AS n FROM ({CORPUS_TOKENS}) GROUP BY ALL)
SELECT a.word, count(c.word) AS n_anagrams, coalesce(sum(c.n), 0)::BIGINT AS n_occurrences,
       first(c.word ORDER BY c.n DESC, c.word) AS best_anagram
FROM asked a LEFT JOIN counts c ON a.anagram_key = c.anagram_key AND a.word <> c.word
GROUP BY a.word
"""
