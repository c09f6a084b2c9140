"""Forecasting, estimation and classification models trained on the readings.

Most models are fitted from sums aggregated in Spark, so fitting takes one pass and a leave-one-out
fit only requires subtracting a plant's own terms. Results include the values needed for evaluation:
held-out actuals, a baseline or the registry value.
"""
