"""Batch analytics for service performance, network topology and feed quality."""
