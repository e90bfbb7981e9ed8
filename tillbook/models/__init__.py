"""Prediction, forecasting and clustering models, each trained only on data before its cut-off."""
