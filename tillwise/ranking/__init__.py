"""Ranking metrics, losses and learning to rank.

Tables have one row per document: `query_id`, `doc_id`, a graded `label`, and a `score` or `features`.
A query's documents are ranked by descending score, nulls last, then by id.
"""
