"""Training, registration and scoring jobs for the risk-tier models."""
