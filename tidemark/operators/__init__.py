"""DataFrame operators. Each takes and returns DataFrames; none collects rows."""
