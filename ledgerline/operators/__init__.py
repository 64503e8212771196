"""DataFrame operators: filters, cleaning, quality checks, joins, aggregates,
windows, quantiles and sampling."""
