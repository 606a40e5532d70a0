"""Text corpus preparation for language-model training: filtering, deduplication, tokenisation and sharding.

Row-wise operators preserve all input rows and columns and append their output columns. An input column with the
same name as an output column is overwritten. Nothing else in the library depends on this package.
"""
