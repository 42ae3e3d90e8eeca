"""Tolerant ingest of nested JSON Lines feeds into relational tables, on Spark."""
