"""DataFrame transformations. Each operator processes all contacts across all archives at once."""
