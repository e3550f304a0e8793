"""Predict future utilization tiers for health plan members from claims data using PySpark."""

from caretier.study import DateWindow, Study

__all__ = ["DateWindow", "Study"]
