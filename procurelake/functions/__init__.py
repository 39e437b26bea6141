"""Column-level functions: JSON value access, text cleaning, timestamps."""

from procurelake.functions import json_values, text, timestamps

__all__ = ["json_values", "text", "timestamps"]
