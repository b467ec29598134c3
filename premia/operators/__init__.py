"""DataFrame operators: validation, cleaning, encoding, splits, drift, models, explanations, monitoring."""
