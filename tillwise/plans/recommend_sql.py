"""Brute-force DuckDB SQL implementations of the deterministic recommenders and their evaluation."""

FRIEND_GRAPH = """
    links AS (
        SELECT * FROM (SELECT uid, friend_uid FROM friendships UNION SELECT friend_uid, uid FROM friendships)
        WHERE uid <> friend_uid),
    degrees AS (SELECT uid, count(*) AS degree FROM links GROUP BY 1)"""


def _popular_unseen_sql(source: str) -> str:
    return f"""
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, artist_id)::int AS rank, artist_id,
           plays
    FROM (SELECT * FROM (SELECT DISTINCT user_id FROM listens),
        (SELECT artist_id, count(*) AS plays FROM {source} GROUP BY 1))
    ANTI JOIN {source} USING (user_id, artist_id) QUALIFY rank <= 20
"""


POPULAR_UNSEEN_ARTISTS = _popular_unseen_sql("listens")

RECOMMENDATION_METRICS = f"""
WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY listen_id DESC) <= 3 AS held_out FROM listens),
training AS (SELECT * FROM marked WHERE NOT held_out),
truth AS (SELECT user_id, list(DISTINCT artist_id) AS wanted FROM marked WHERE held_out GROUP BY 1),
judged AS (
    SELECT user_id, len(wanted) AS n, rank, coalesce(artist_id IN wanted, false)::int AS hit,
           sum(hit) OVER (PARTITION BY user_id ORDER BY rank) AS so_far
    FROM truth LEFT JOIN ({_popular_unseen_sql("training")}) USING (user_id))
SELECT user_id, n::int AS n_relevant, sum(hit)::int AS hits, max(hit)::double AS hit_rate, hits / 20 AS precision_20,
       hits / n AS recall_20, coalesce(sum(hit * so_far / rank) / 20, 0) AS average_precision,
       coalesce(sum(hit / log2(rank + 1)) / sum(1 / log2(rank + 1)) FILTER (rank <= n), 0) AS ndcg_20,
       coalesce(max(hit / rank), 0) AS reciprocal_rank
FROM judged GROUP BY user_id, n
"""

LISTENING_SEQUENCES = """
SELECT user_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_code, count(*) AS n_listens,
       coalesce(list(code ORDER BY listen_id) FILTER (from_end > 3), []) AS history,
       list(code ORDER BY listen_id) FILTER (from_end <= 3) AS held_out
FROM (
    SELECT *, dense_rank() OVER (ORDER BY artist_id) - 1 AS code,
           row_number() OVER (PARTITION BY user_id ORDER BY listen_id DESC) AS from_end
    FROM listens)
GROUP BY 1
"""

TITLE_TEXT_EMBEDDINGS = r"""
WITH texts AS (
    SELECT title_id, regexp_extract_all(lower(coalesce(description, '')), '[\pL\p{Nd}]+') AS tokens FROM titles),
counts AS (
    SELECT title_id, token, count(*) AS tf FROM (SELECT title_id, unnest(tokens) AS token FROM texts) GROUP BY 1, 2),
weighted AS (
    SELECT *, tf * tf * (ln((1 + (SELECT count(*) FROM titles)) / (1 + count(*) OVER (PARTITION BY token))) + 1)
        AS weight
    FROM counts JOIN word_vectors USING (token)),
cells AS (
    SELECT title_id, place, sum(tf) AS known, sum(weight * x) / sum(weight) AS mean
    FROM (SELECT *, unnest(vec) AS x, unnest(range(50)) AS place FROM weighted) GROUP BY 1, 2)
SELECT title_id, len(tokens)::int AS n_tokens, coalesce(known, 0)::int AS n_known,
       coalesce(means, list_transform(range(50), lambda i: 0.0::double)) AS embedding
FROM texts LEFT JOIN (SELECT title_id, known, list(mean ORDER BY place) AS means FROM cells
    GROUP BY 1, 2) USING (title_id)
"""

SIMILAR_TITLES_BY_KEYWORDS = """
WITH weights AS (
    SELECT title_id, word, count(*) / sqrt(sum(count(*) ** 2) OVER (PARTITION BY title_id)) AS weight
    FROM (SELECT title_id, unnest(keywords) AS word FROM titles) WHERE word IS NOT NULL GROUP BY 1, 2),
pairs AS (
    SELECT a.title_id, b.title_id AS similar_id, sum(a.weight * b.weight) AS similarity
    FROM weights a JOIN weights b ON a.word = b.word AND a.title_id <> b.title_id GROUP BY 1, 2)
SELECT title_id, row_number() OVER (PARTITION BY title_id ORDER BY round(similarity, 9) DESC, similar_id)::int AS rank,
       similar_id, similarity
FROM pairs QUALIFY rank <= 10
"""

FRIENDS_OF_FRIENDS = f"""
WITH {FRIEND_GRAPH},
rarity AS (SELECT uid, ln((SELECT count(DISTINCT uid) FROM friendships) / degree) AS idf FROM degrees),
paths AS (
    SELECT a.friend_uid AS uid, b.friend_uid, count(*) AS common_friends, sum(idf) AS overlap
    FROM links a JOIN links b USING (uid) JOIN rarity USING (uid) WHERE a.friend_uid <> b.friend_uid GROUP BY 1, 2)
SELECT p.uid, row_number() OVER (PARTITION BY p.uid ORDER BY round(idf * overlap, 9) DESC, friend_uid)::int AS rank,
       friend_uid AS suggested_uid, common_friends, idf * overlap AS score
FROM (SELECT * FROM paths ANTI JOIN links USING (uid, friend_uid)) p JOIN rarity r ON r.uid = p.friend_uid
QUALIFY rank <= 20
"""
