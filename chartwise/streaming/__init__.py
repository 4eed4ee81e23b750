"""Incremental jobs over streams of readings."""
