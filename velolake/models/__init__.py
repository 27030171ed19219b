"""Forecasting, prediction and clustering models, fitted with Spark MLlib."""
