"""Readers for landing tables, API response pages, export files and live paginated services."""
