"""Data quality tests, declared separately from the models, and cross-layer reconciliation audits."""
