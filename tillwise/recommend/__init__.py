"""Content-based, collaborative filtering and graph recommenders, and their evaluation.

Interactions are rows of `user_id`, `item_id` and, where order matters, `seq`. Recommendations are rows of
`user_id`, `rank`, `item_id` and `score`, and always exclude items that the user has already seen.
"""
