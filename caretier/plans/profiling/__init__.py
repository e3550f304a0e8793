"""Profiling of the raw claims and member features. Each report provides the data for a chart."""
