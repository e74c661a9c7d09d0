"""DataFrame operators: flatten, profile and drift, vault, star schema, quality, reports."""
