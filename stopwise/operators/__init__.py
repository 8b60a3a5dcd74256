"""Table-level operators: spatial joins, ordered numbering, statistics, graphs."""
