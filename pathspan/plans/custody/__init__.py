"""Custody extract pipelines: staging, corrections, audits, population metrics and forecasts."""
