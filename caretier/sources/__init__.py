"""Readers and writers for claims tables, exports, reports, SQL tables and the feature store."""
