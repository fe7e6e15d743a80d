"""Retail sales warehouse on Spark.

Loads sales extracts into a typed star schema, validates and audits it, and
answers business questions (revenue, margin, growth, rankings, segmentation,
cohorts) as lazy DataFrame jobs over that star.
"""

from retailstar.sources.star import Star, load_star

__all__ = ["Star", "load_star"]
