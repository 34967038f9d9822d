"""Readers and writers: flight files, airports, stored forecasts, archives."""
