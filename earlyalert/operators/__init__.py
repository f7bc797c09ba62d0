"""Reusable distributed operators: ranking, sampling, encoders, metrics, models, neighbours."""
