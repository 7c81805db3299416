"""Named query plans: each reads a shop folder and returns the query's DataFrame."""
