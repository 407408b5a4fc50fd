"""Named queries: each function takes a session and the folder of the input
tables and returns the query's DataFrame, built lazily."""
