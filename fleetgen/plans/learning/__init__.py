"""Queries for forecasting, estimation and classification models trained on the readings."""
