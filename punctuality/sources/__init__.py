"""Reading the star and writing reports."""

from punctuality.sources.star import SchemaError, Star, conform, load_star

__all__ = ["Star", "SchemaError", "conform", "load_star"]
