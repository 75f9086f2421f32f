"""DuckDB reference queries that the tests use to validate some of the reports.

They favor simplicity over scalability and read the corpus tables as views.
"""

EXACT_DUPLICATE_GROUPS = """
SELECT
    doc_id,
    max(doc_id) OVER same_text AS keep_id,
    count(*) OVER same_text AS group_size,
    doc_id = keep_id AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

REPEATED_PASSAGES = r"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER onward AS passage, count(*) OVER onward = 50 AS is_whole
    FROM words
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
judged AS (
    SELECT *, is_whole AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats FROM windows
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS goes
    FROM judged
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

EMBEDDING_GROUPS = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT one.vec_id, other.vec_id AS partner
    FROM usable AS one JOIN usable AS other USING (label)
    WHERE one.vec_id <> other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.93
),
reached(vec_id, origin) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT partner, origin FROM reached JOIN links USING (vec_id) WHERE origin < partner
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(origin) AS component_id,
    vec_id = component_id AS kept
FROM reached
GROUP BY vec_id
"""

CHAT_ROUND_TRIP = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
),
joined AS (
    SELECT
        conv_id,
        count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS whole,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS learned
    FROM turns
    GROUP BY conv_id
)
SELECT
    conv_id,
    n_turns,
    sha256(whole) AS turns_sha256,
    length(learned) AS loss_chars,
    sha256(learned) AS loss_sha256,
    length(whole) + n_turns * length('<|im_start|><|im_end|>')
        + len(regexp_extract_all(whole, '<\\*\|(im_start|im_end|endoftext)\|>')) AS formatted_chars
FROM joined
"""
