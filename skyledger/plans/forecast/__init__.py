"""Forecasts of the 13 space-weather series at every station."""
