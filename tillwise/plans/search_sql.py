"""DuckDB SQL implementations of the question encodings and exact vector search."""


def _tokenize_sql(text_expr: str) -> str:
    return rf"regexp_extract_all(lower({text_expr}), '[^[:punct:]\pZ\t-\r\x{{85}}]+')"


_ONES = "list_transform(range(50), lambda i: 1.0::double)"

QUESTIONS = f"""
    clean AS (SELECT DISTINCT * FROM question_pairs WHERE COLUMNS(*) IS NOT NULL),
    questions AS (
        SELECT question_id, question_text, {_tokenize_sql("question_text")} AS tokens
        FROM (
            SELECT pair_id, unnest([id_left, id_right]) AS question_id,
                   unnest([text_left, text_right]) AS question_text,
                   unnest([0, 1]) AS side
            FROM clean)
        QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY side DESC, pair_id DESC) = 1)"""

ENCODE_QUESTIONS = f"""
WITH {QUESTIONS},
vocabulary AS (
    SELECT token, row_number() OVER (ORDER BY token) + 1 AS token_id
    FROM (SELECT DISTINCT unnest({_tokenize_sql("text_left || ' ' || text_right")}) AS token FROM clean
        WHERE partition_type = 'train')),
coded AS (
    SELECT question_id, len(tokens) AS n, place, if(place > len(tokens), 0, coalesce(token_id, 1)) AS code
    FROM (SELECT *, unnest(range(1, 31)) AS place FROM questions) LEFT JOIN vocabulary ON token = tokens[place])
SELECT question_id, list(code ORDER BY place) AS token_ids, n::int AS n_tokens,
       count(*) FILTER (code = 1)::int AS n_unknown
FROM coded GROUP BY question_id, n
"""

MEAN_VECTORS = f"""
    cells AS (
        SELECT question_id, unnest(coalesce(vec, {_ONES})) AS x, unnest(range(50)) AS place
        FROM (SELECT question_id, unnest(tokens) AS token FROM questions) LEFT JOIN word_vectors USING (token)),
    means AS (
        SELECT question_id, list(x ORDER BY place) AS embedding
        FROM (SELECT question_id, place, avg(x) AS x FROM cells GROUP BY 1, 2) GROUP BY 1)"""

QUESTION_PAIR_DISTANCES = f"""
WITH {QUESTIONS}, {MEAN_VECTORS},
sides AS (
    SELECT pair_id, label, l.embedding AS a, r.embedding AS b
    FROM clean LEFT JOIN means l ON l.question_id = id_left LEFT JOIN means r ON r.question_id = id_right)
SELECT pair_id, label,
       coalesce(list_dot_product(a, b) / nullif(sqrt(list_dot_product(a, a) * list_dot_product(b, b)), 0), 0) AS cosine,
       list_sum(list_transform(a, lambda x, i: abs(x - b[i]))) AS l1_distance, list_distance(a, b) AS l2_distance
FROM sides
"""

KERNEL_MATCH_FEATURES = f"""
WITH {QUESTIONS},
sides AS (
    SELECT pair_id, unnest([0, 1]) AS side, unnest([{_tokenize_sql("text_left")}[:30], {_tokenize_sql("text_right")}[:30]]) AS kept
    FROM clean),
words AS (
    SELECT pair_id, side, place, coalesce(vec, {_ONES}) AS v, sqrt(list_dot_product(v, v)) AS norm
    FROM (SELECT *, unnest(kept) AS token, unnest(range(len(kept))) AS place FROM sides)
    LEFT JOIN word_vectors USING (token)),
cosines AS (
    SELECT pair_id, l.place, coalesce(list_dot_product(l.v, r.v) / nullif(l.norm * r.norm, 0), 0) AS c
    FROM words l JOIN words r USING (pair_id) WHERE l.side = 0 AND r.side = 1),
shapes AS (
    SELECT k, if(k = 20, 1, -0.95 + k / 10) AS centre, if(k = 20, 0.001, 0.1) AS width FROM range(21) AS every(k)),
pooled AS (
    SELECT pair_id, k, ln(1 + sum(exp(-((c - centre) ** 2) / (2 * width ** 2)))) AS part FROM cosines, shapes
    GROUP BY 1, 2, place)
SELECT pair_id, list(feature ORDER BY k) AS kernels
FROM (
    SELECT pair_id, k, coalesce(sum(part), 0) AS feature
    FROM (SELECT pair_id, k FROM clean, shapes) LEFT JOIN pooled USING (pair_id, k) GROUP BY 1, 2)
GROUP BY 1
"""

NEAREST_NEIGHBOURS = """
WITH points AS (
    SELECT vec_id, embedding::double[] AS v FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64),
measures AS (
    SELECT a.vec_id, b.vec_id AS neighbour_id, unnest(['l2', 'inner_product']) AS metric, unnest([1, -1]) AS direction,
           unnest([list_distance(a.v, b.v), list_dot_product(a.v, b.v)]) AS measure
    FROM points a JOIN points b ON a.vec_id <> b.vec_id)
SELECT metric, vec_id,
       row_number() OVER (PARTITION BY metric, vec_id
           ORDER BY direction * round(measure, 9), neighbour_id)::int AS rank,
       neighbour_id, measure
FROM measures QUALIFY rank <= 10
"""
