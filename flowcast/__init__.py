"""Hourly net flow of a bike-share network: preparation, forecasting and scoring on Spark."""

__version__ = "0.1.0"
