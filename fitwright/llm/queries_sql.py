"""Brute-force DuckDB SQL equivalents of the :mod:`fitwright.llm.queries` queries that can be expressed in SQL."""

EXACT_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS steps
    FROM embeddings
    WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.steps, other.steps)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON len(query.steps) = len(other.steps) AND query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

CONVERSATION_DIGESTS_SQL = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), measured AS (
    SELECT *,
        if(role = 'assistant', text, '') AS trained,
        CASE role WHEN 'system' THEN 17 WHEN 'user' THEN 13 WHEN 'assistant' THEN 12
            ELSE 20 + length(role) END AS marks,
        len(regexp_extract_all(role || ' ' || text, '<\\*/?s>|\[\\*(/?(INST|SYSTEM|ROLE)|ANSWER|/TURN)\]')) AS escapes
    FROM turns
)
SELECT conv_id,
    count(*) AS n_turns,
    sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text)) AS turns_sha256,
    sum(length(trained))::BIGINT AS loss_chars,
    sha256(string_agg(trained, '' ORDER BY turn, role, text)) AS loss_sha256,
    3 + sum(length(text) + marks + escapes)::BIGINT AS formatted_chars
FROM measured
GROUP BY conv_id
"""

EMBEDDING_COMPONENTS_SQL = """
WITH RECURSIVE vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT own.vec_id, other.vec_id AS other_id
    FROM vectors AS own JOIN vectors AS other ON own.label = other.label AND len(own.vector) = len(other.vector)
    WHERE own.vec_id <> other.vec_id AND list_cosine_similarity(own.vector, other.vector) >= 0.98
), reached AS (
    SELECT vec_id, vec_id AS target FROM embeddings
    UNION
    SELECT links.vec_id, target FROM links JOIN reached ON other_id = reached.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(target) AS component_id, vec_id = min(target) AS kept
FROM reached
GROUP BY vec_id
"""

BENCHMARK_MATCHES_SQL = r"""
WITH texts AS (
    SELECT doc_id AS id, false AS asks, text FROM documents UNION ALL SELECT item_id, true, text FROM benchmark
), terms AS (
    SELECT id, asks, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf,
           sum(count(*)) OVER (PARTITION BY id) AS length, count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE NOT asks GROUP BY id, term
), impacts AS (
    SELECT doc_id, term, floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * length * documents // all_terms))) AS impact
    FROM postings, (SELECT count(DISTINCT doc_id) AS documents, sum(tf) AS all_terms FROM postings)
), scores AS (
    SELECT id AS item_id, doc_id, sum(impact)::BIGINT AS score
    FROM (SELECT DISTINCT id, term FROM terms WHERE asks) JOIN impacts USING (term)
    GROUP BY id, doc_id HAVING score > 0
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores
QUALIFY rank <= 10
"""
