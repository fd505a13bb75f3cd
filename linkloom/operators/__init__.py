"""DataFrame transformations used as building blocks by jobs and queries."""
