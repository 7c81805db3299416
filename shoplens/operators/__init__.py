"""DataFrame operators: each takes a ``Shop`` (and parameters) and returns DataFrames."""
