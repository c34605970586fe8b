"""Transformations that turn poll responses into the live board, with no I/O."""
