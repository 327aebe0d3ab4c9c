"""DataFrame transformations from bronze to silver to gold. None of them writes a table."""
