"""Table-to-table operators: relational, cleaning, features, ordering, quality, graphs."""
