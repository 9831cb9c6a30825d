"""ledgerlake: Spark-native loading, staging and data-quality checks for ERP extracts."""

__version__ = "0.1.0"
