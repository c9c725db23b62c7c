"""DataFrame operators: the shuffles (aggregations, joins, windows) of the jobs."""
