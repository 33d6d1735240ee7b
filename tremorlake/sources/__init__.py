"""Ingestion: land service responses as files and parse their lines into flat, typed rows."""
