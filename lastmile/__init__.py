"""Analytics, data quality and workflows for a last-mile parcel back office, on Spark."""

__version__ = "0.1.0"
