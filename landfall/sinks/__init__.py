"""Idempotent writers for tables and files in shared storage."""
