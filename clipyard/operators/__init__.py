"""DataFrame -> DataFrame operators of the preflight and run-catalog pipelines."""
