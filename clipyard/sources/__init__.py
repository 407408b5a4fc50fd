"""Readers of the input tables and of the raw media and run lakes."""
