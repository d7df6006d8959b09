"""DataFrame operators: rollups, joins, checks, time-series analytics and models."""
