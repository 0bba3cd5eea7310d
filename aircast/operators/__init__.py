"""DataFrame operators: the monthly panel, alignment, observed index, trends, quality, models."""
