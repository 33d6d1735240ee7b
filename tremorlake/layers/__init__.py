"""Staging, warehouse and mart layers: model definitions, refresh strategies and data quality checks."""
