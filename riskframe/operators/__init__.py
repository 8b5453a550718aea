"""DataFrame transformations, parameterised by column names and thresholds."""
