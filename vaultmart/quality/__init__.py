"""Data quality checks: type conversion losses, excluded rows and cross-layer reconciliation."""
