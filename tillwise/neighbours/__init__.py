"""Nearest-neighbour search between two DataFrames of vectors.

Each search has its own candidate generation strategy: a tree of cells in `join` and in the persisted `inverted_lists`,
bands of decreasing norm in `products`, and locality-sensitive orderings in `hybrid`. The candidates are partitioned
into `tiles` of bounded size. Each task scores a tile by NumPy matrix multiplication and emits k rows per query, so
candidate pairs are never shuffled.
"""
