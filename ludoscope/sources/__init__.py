"""Readers for the raw inputs: landed tables, CSV snapshots and API pages."""
