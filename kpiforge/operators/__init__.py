"""General DataFrame operators: cleaning, quantiles, ranking, relational helpers, statistics, sampling."""
