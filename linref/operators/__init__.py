"""DataFrame -> DataFrame operators: decoding, CDC conversion, extents, joins, lookups, monitoring."""
