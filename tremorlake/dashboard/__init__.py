"""Datasets for the dashboard's lists, charts and maps, all computed from the mart."""
