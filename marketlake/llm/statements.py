"""DuckDB reference queries for some of the corpus reports, written for clarity rather than scale."""

EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.95
),
reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id,
       min(other) = vec_id AS kept
FROM reached
GROUP BY vec_id
"""

NEAREST_EMBEDDINGS_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT query.vec_id AS query_id, candidate.vec_id, list_dot_product(query.vector, candidate.vector)::BIGINT AS score
    FROM usable query JOIN usable candidate ON candidate.vec_id <> query.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

BACKOFF_SCORES_SQL = r"""
WITH texts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
),
words AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
endings AS (
    SELECT doc_id, place, word AS unigram, lag(word) OVER so_far || ' ' || word AS bigram,
           lag(word, 2) OVER so_far || ' ' || bigram AS trigram
    FROM words
    WINDOW so_far AS (PARTITION BY doc_id ORDER BY place)
),
ngrams AS (SELECT doc_id, place, unnest([1, 2, 3]) AS n, unnest([unigram, bigram, trigram]) AS ngram FROM endings),
counted AS (
    SELECT doc_id, place, n,
           count(*) OVER (PARTITION BY ngram) - count(*) OVER (PARTITION BY ngram, doc_id) AS elsewhere,
           greatest(count(*) OVER (PARTITION BY n) - count(*) OVER (PARTITION BY n, doc_id), 1) AS all_elsewhere
    FROM ngrams
    WHERE ngram IS NOT NULL
),
matches AS (
    SELECT own.doc_id, own.place, max(if(own.elsewhere > 0, own.n, 0)) AS matched,
           arg_max(greatest(own.elsewhere, 1) / coalesce(context.elsewhere, own.all_elsewhere), own.n) AS ratio
    FROM counted own
    LEFT JOIN counted context ON context.doc_id = own.doc_id AND context.place = own.place - 1 AND context.n = own.n - 1
    WHERE own.elsewhere > 0 OR own.n = 1
    GROUP BY ALL
)
SELECT doc_id,
       count(place) AS n_words,
       coalesce(sum(log10(ratio * pow(0.4::DOUBLE, least(place, 3) - matched))), 0) AS log10_score,
       pow(10, -log10_score / nullif(n_words, 0)) AS perplexity,
       count(*) FILTER (matched = 0) AS n_unknown,
       count(*) FILTER (matched = 1) AS n_unigram,
       count(*) FILTER (matched = 2) AS n_bigram,
       count(*) FILTER (matched = 3) AS n_trigram
FROM documents LEFT JOIN matches USING (doc_id)
GROUP BY doc_id
"""
