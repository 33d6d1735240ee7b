"""Seismicity analysis: duplicate reports, aftershocks and active zones."""
