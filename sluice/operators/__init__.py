"""DataFrame operators: cleansing steps, windows, keys, joins, quality checks, estimates."""
