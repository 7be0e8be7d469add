"""Forecasting, prediction and scoring models trained on historical trips."""
