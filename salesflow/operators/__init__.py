"""Domain-agnostic DataFrame operators. All of them handle skewed keys."""
