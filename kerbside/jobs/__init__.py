"""Batch and periodic jobs that maintain and read the arrivals table."""
