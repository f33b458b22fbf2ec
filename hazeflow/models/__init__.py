"""Forecasting, estimation and clustering models trained with Spark ML."""
