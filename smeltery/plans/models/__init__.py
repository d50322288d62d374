"""Forecasting, scoring and recommendation models."""
