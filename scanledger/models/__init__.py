"""Risk scoring and forecasting models, fitted with aggregations."""
