"""General-purpose grouping and join utilities that handle data skew."""
