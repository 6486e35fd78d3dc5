"""Forecasting, scoring and segmentation models trained on ledger data."""
