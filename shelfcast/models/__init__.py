"""Forecasting and other models trained on the sales history."""
