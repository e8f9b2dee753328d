"""Anomaly detection models for finding plausible but incorrect data."""
