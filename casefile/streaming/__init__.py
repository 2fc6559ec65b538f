"""Incremental maintenance of the application table and evaluation metrics."""
