"""DataFrame transformations for bags of words, models, joins, ranking and graphs."""
