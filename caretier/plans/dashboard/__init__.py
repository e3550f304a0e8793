"""Metrics for the care-management dashboard."""
