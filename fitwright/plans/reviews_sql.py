"""DuckDB SQL equivalents of the vocabulary, sequence and word-vector jobs."""

WHITESPACE_PATTERN = r"[\x09-\x0D\x1C-\x1F\x85\x{2028}\x{2029}\p{Zs}]"

WORD_VECTORS_CTE = rf"""vector_lines AS (
    SELECT line_no, string_split(trim(regexp_replace(line_text, '{WHITESPACE_PATTERN}+', ' ', 'g'), ' '), ' ') AS fields
    FROM lexicon_lines WHERE file_name = 'vectors.txt'
), vectors AS (
    SELECT fields[1] AS word, (row_number() OVER (ORDER BY min(line_no)) - 1)::INT AS word_no,
           arg_max(fields[2:], line_no)::DOUBLE[] AS vector
    FROM vector_lines
    WHERE len(fields) = 101 AND list_bool_and([regexp_full_match(x, '-?\d+(\.\d+)?') FOR x IN fields[2:]])
    GROUP BY word QUALIFY word_no < 100000
)"""

# DuckDB lowercases each character independently, so the dotted capital I and the final sigma are handled first.
_RANKS_CTE = r"""labelled AS (
    SELECT review_id, file_path LIKE 'train/%' AS train,
           lower(regexp_replace(replace(coalesce(body, ''), 'İ', 'i' || chr(775)),
                                '([\p{Lu}\p{Ll}])Σ([^\p{Lu}\p{Ll}]|$)', '\1ς\2', 'g')) AS lowered,
           [x FOR x IN regexp_split_to_array(lowered, '[\t\n -&(-/:-@\[-`{-~]') IF x <> ''] AS words
    FROM reviews WHERE regexp_full_match(file_path, '(train|test)/(neg|pos)/[^/]+\.txt')
), tokens AS (
    SELECT review_id, train, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM labelled
), ranks AS (
    SELECT word, count(*) AS occurrences, row_number() OVER (ORDER BY count(*) DESC, word) AS rank
    FROM tokens WHERE train GROUP BY word
)"""

_SEQUENCES_CTE = """ids AS (
    SELECT review_id, list(if(rank <= 998, rank + 1, 1)::INT ORDER BY place) AS head,
           list(rank::INT ORDER BY place) FILTER (rank <= 99999) AS tail
    FROM tokens LEFT JOIN ranks USING (word) GROUP BY review_id
), sequences AS (
    SELECT review_id, (coalesce(head, []) || repeat([0], 100))[:100] AS head_ids,
           (repeat([0], 20) || coalesce(tail, []))[-20:] AS tail_ids
    FROM labelled LEFT JOIN ids USING (review_id)
)"""

_MATRIX_CTE = """matrix AS (
    SELECT word_id, word, vector IS NOT NULL AS matched, coalesce(vector, repeat([0::DOUBLE], 100)) AS vector
    FROM (SELECT rank::INT AS word_id, word FROM ranks WHERE rank <= 99999 UNION ALL SELECT 0, NULL)
    LEFT JOIN vectors USING (word)
)"""

WORD_VOCABULARY_SQL = f"""
WITH {_RANKS_CTE}
SELECT word, rank + 1 AS word_id, occurrences, word_id < 1000 AS kept FROM ranks
UNION ALL SELECT '<OOV>', 1, 0, true
"""

PADDED_SEQUENCES_SQL = f"WITH {_RANKS_CTE}, {_SEQUENCES_CTE} SELECT * FROM sequences"

EMBEDDING_MATRIX_SQL = (
    f"WITH {_RANKS_CTE}, {WORD_VECTORS_CTE}, {_MATRIX_CTE} SELECT * FROM matrix"
)

POOLED_VECTORS_SQL = f"""
WITH {_RANKS_CTE}, {_SEQUENCES_CTE}, {WORD_VECTORS_CTE}, {_MATRIX_CTE}, components AS (
    SELECT review_id, matched, unnest(vector) AS x, generate_subscripts(vector, 1) AS dimension
    FROM (SELECT review_id, unnest(tail_ids) AS word_id FROM sequences) JOIN matrix USING (word_id)
), pooled AS (
    SELECT review_id, dimension, count_if(matched) AS matched, round(sum(x) / 20, 6) AS mean, max(x) AS top
    FROM components GROUP BY review_id, dimension
)
SELECT review_id, max(matched)::INT AS matched, list(mean ORDER BY dimension) AS mean_vector,
       list(top ORDER BY dimension) AS max_vector
FROM pooled GROUP BY review_id
"""
