"""Fitted models: rate curves, risk scores, forecasts, profiles and learned report rules."""
