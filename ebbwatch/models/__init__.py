"""Training, tuning, persistence and scoring of churn models."""
