"""Spark ML models trained on the input feeds."""
