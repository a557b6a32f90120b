"""Warehouse jobs: raw, cleansed and star-schema layers, checks and reports."""
