"""Reusable relational, time-series, ordering and statistical operators."""
