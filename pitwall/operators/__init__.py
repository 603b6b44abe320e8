"""DataFrame operators: merges, table writes, row selection, joins, aggregates and ranks."""
