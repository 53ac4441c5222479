"""Forecasting models fitted to all series at once and stored as tables."""
