"""Structured Streaming versions of the online jobs: scoring, anomaly rate, service metrics, alerts."""
