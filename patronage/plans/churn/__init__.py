"""Churn: signals, training tables, class balancing, models and explainability."""
