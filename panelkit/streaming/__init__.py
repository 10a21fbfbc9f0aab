"""Incremental jobs that keep division-year features current as inputs land."""
