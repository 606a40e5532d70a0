"""DuckDB SQL implementations of the ranking metrics, losses and gradients, using explicit document pairs."""

RANKING_METRICS = """
WITH ranked AS (
    SELECT query_id, label, row_number() OVER served AS r, sum((label >= 1)::int) OVER served AS hits,
           coalesce(product((1 - label / 4) * 0.85) OVER (served ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
               1) AS look,
           row_number() OVER (PARTITION BY query_id ORDER BY label DESC) AS best
    FROM judged_docs WINDOW served AS (PARTITION BY query_id ORDER BY served_score DESC NULLS LAST, doc_id))
SELECT query_id, count(*) AS n_docs, sum((2 ** label - 1) / log2(r + 1)) FILTER (r <= 10) AS dcg_10,
       coalesce(dcg_10 / nullif(sum((2 ** label - 1) / log2(best + 1)) FILTER (best <= 10), 0), 0) AS ndcg_10,
       coalesce(sum(label / log2(r + 1)) / nullif(sum(label / log2(best + 1)), 0), 0) AS ndcg_linear,
       if(max(label) > 0, 1 / first(r ORDER BY label DESC, r), 0) AS reciprocal_rank,
       if(max(label) > 0, max(hits) FILTER (r <= 10) / least(10, max(hits)), -1) AS precision_10,
       coalesce(avg(hits / r) FILTER (label >= 1), -1) AS average_precision, sum(look * label / 4) AS p_found
FROM ranked GROUP BY 1
"""

RANKING_LOSSES = """
WITH docs AS (
    SELECT query_id, label, served_score - max(served_score) OVER (PARTITION BY query_id) AS s, served_score
    FROM judged_docs WHERE served_score IS NOT NULL),
pairs AS (
    SELECT query_id, count(*) AS ordered, count(*) FILTER (i.served_score < j.served_score) AS swapped,
           avg(greatest(j.s - i.s, 0) + ln(1 + exp(-abs(j.s - i.s)))) AS loss
    FROM docs i JOIN docs j USING (query_id) WHERE i.label > j.label GROUP BY 1),
softmax AS (
    SELECT query_id, exp(label) / sum(exp(label)) OVER whole AS p, s - ln(sum(exp(s)) OVER whole) AS log_q
    FROM docs WINDOW whole AS (PARTITION BY query_id))
SELECT query_id, coalesce(ordered, 0) AS ordered_pairs, coalesce(swapped, 0) AS swapped_pairs, loss AS pairwise_loss,
       -sum(p * log_q) AS cross_entropy, sum(p * (ln(p) - log_q)) AS kl_divergence
FROM softmax LEFT JOIN pairs USING (query_id) GROUP BY 1, 2, 3, 4
"""

SCALE_WITHIN_QUERY = """
SELECT doc_id, query_id, list(z ORDER BY place) AS scaled
FROM (
    SELECT *, if(min(x) OVER peers < max(x) OVER peers, (x - avg(x) OVER peers) / stddev_pop(x) OVER peers, 0) AS z
    FROM (SELECT doc_id, query_id, unnest(features) AS x, unnest(range(16)) AS place FROM judged_docs)
    WINDOW peers AS (PARTITION BY query_id, place))
GROUP BY 1, 2
"""

LAMBDA_GRADIENTS = """
WITH docs AS (
    SELECT doc_id, query_id, label, coalesce(served_score, 0) AS s,
           row_number() OVER (PARTITION BY query_id ORDER BY coalesce(served_score, 0) DESC, doc_id) AS r,
           row_number() OVER (PARTITION BY query_id ORDER BY label DESC) AS best
    FROM judged_docs),
ideals AS (SELECT query_id, sum((2 ** label - 1) / log2(best + 1)) AS ideal FROM docs WHERE best <= 10 GROUP BY 1)
SELECT i.doc_id, query_id, i.r::int AS rank,
       coalesce(sum((0.5 * (1 - sign(i.label - j.label)) - 1 / (1 + exp(least(i.s - j.s, 700))))
           * abs(2 ** i.label - 2 ** j.label) * abs(1 / log2(i.r + 1) - 1 / log2(j.r + 1)) / nullif(ideal, 0)),
           0) AS gradient
FROM docs i JOIN docs j USING (query_id) JOIN ideals USING (query_id) GROUP BY 1, 2, 3
"""
