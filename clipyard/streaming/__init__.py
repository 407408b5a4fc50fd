"""Structured Streaming and incremental maintenance of the run and job tables."""
