"""Retail order analytics on Spark: from a raw change log to audited revenue reports."""
