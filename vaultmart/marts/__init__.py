"""Data marts: the payment star schema and summaries of billing, issues and subscribers."""
