"""DataFrame operators: transforms, joins, skew handling, merges, control selection, audit logs."""
