"""Fitted transforms and forecasting models."""
