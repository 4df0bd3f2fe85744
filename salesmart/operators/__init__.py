"""DataFrame operators: cleaning, joins, enrichment, reports, forecast."""
