"""Forecasts and station observations: parsing, data quality, outlooks and corrections."""
