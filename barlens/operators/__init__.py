"""Lazy DataFrame operators: cleaning, resampling, features, trades, metrics, models."""
