"""A Spark data lake for film and TV title catalogs.

Raw deliveries are cleaned, validated and enriched into Silver. Invalid rows go to Quarantine with
their rejection reasons, and Gold aggregates Silver into counts. See the README for a package
overview.
"""

__version__ = "0.1.0"
