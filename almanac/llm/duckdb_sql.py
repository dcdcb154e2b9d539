"""Straightforward DuckDB reference implementations of some of the corpus queries."""

HIGHEST_INNER_PRODUCTS = """
WITH usable AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(
        list_resize(q.steps, greatest(len(q.steps), len(c.steps)), 0),
        list_resize(c.steps, greatest(len(q.steps), len(c.steps)), 0))::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id != c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20"""

NEAR_DUPLICATE_LINKS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
shingles AS (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM placed QUALIFY place <= greatest(n - 4, 1)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b ON a.run = b.run AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles, min(other) AS component_id,
    (SELECT count(*) FROM links l WHERE l.doc_id = r.doc_id) AS n_links
FROM reached r GROUP BY doc_id"""

EXACT_DUPLICATES = r"""
WITH plain AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
    sha256(text) AS text_sha256
FROM plain WINDOW same AS (PARTITION BY text)"""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words FROM documents
),
grams AS (
    SELECT lang, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
    FROM pieces, (VALUES (1), (2), (3)) sizes(size)
),
counts AS MATERIALIZED (SELECT lang, words, count(*) AS f FROM grams GROUP BY ALL),
candidates AS (SELECT * FROM counts WHERE len(words) > 1 AND f >= 10),
scored AS (
    SELECT c.lang, c.words, c.f AS a, head.f AS l, tail.f AS r,
        (1000000::HUGEINT * c.f * c.f // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
),
inner_pairs AS (SELECT lang, unnest([words[:2], words[2:]]) AS words, f FROM candidates WHERE len(words) = 3),
standing AS (
    SELECT *, array_to_string(words, ' ') AS phrase FROM scored s
    WHERE NOT EXISTS (FROM inner_pairs p WHERE p.lang = s.lang AND p.words = s.words AND 100 * p.f >= 50 * s.a)
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM standing JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000"""

TRAINING_TRIPLES = """
WITH usable AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT a.vec_id AS anchor_id, c.vec_id, a.label = c.label AS alike, list_dot_product(
        list_resize(a.steps, greatest(len(a.steps), len(c.steps)), 0),
        list_resize(c.steps, greatest(len(a.steps), len(c.steps)), 0))::BIGINT AS score
    FROM usable a JOIN usable c ON a.vec_id != c.vec_id WHERE a.vec_id % 100 = 0
),
positives AS (
    FROM scored WHERE alike QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
    (row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id))::INT AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor_id)
WHERE NOT n.alike AND 100 * n.score BETWEEN 30 * p.score AND 90 * p.score QUALIFY rank <= 10"""
