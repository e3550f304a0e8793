"""Scoring endpoint monitoring: baselines, hourly streaming monitors and traffic reports."""
