"""strata: a layered lead warehouse built from Spark DataFrame operations.

Raw extracts land, staging keeps the latest version of each record, the
sanitized zone maps several source systems onto one schema with surrogate keys
and audit columns, the conformed zone merges records by survivorship rules and
loads incrementally, and curated views publish the result.
"""

__version__ = "0.1.0"
