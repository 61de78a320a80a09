"""DataFrame operators that process many time series at once.

``keys`` always lists the columns that identify a series, and ``ts`` is always the timestamp column.
Raw readings only go through aggregations and joins, which distribute a skewed series across the
cluster. Window functions run after resampling, when a series has at most 8,784 rows per year
regardless of its reporting frequency.
"""
