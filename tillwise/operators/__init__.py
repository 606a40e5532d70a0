"""General-purpose DataFrame operators shared by all domain packages."""
