"""Question matching: vocabularies, text embeddings, kernel features, the ranker and the search jobs."""
