"""Prediction, forecasting, recommendation and clustering models trained on the order data."""
