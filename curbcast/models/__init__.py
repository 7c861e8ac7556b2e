"""Demand models: fitting, tuning, saving and forecasting."""
