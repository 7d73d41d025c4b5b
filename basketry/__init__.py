"""basketry: retail and sales-pipeline analytics as Spark DataFrame jobs.

The package cleans raw invoice lines, nets returns against earlier purchases,
builds point-in-time customer features, scores and segments customers by
recency, frequency and spend, labels purchase inactivity, validates and
enriches a sales-opportunity CRM, and profiles data quality.  Every operator
is a function from DataFrames to a DataFrame, so it composes with
``DataFrame.transform`` and runs wherever Spark runs.
"""

from basketry.errors import ContractError

__all__ = ["ContractError"]
