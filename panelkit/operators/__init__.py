"""Reusable DataFrame -> DataFrame building blocks for entity-by-month panels."""
