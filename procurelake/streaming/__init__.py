"""Incremental and streaming maintenance of lake state and run counts."""
