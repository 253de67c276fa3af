"""Relational building blocks of the backfill jobs, composed from DataFrame operations."""
