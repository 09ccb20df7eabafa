"""Statistical and machine learning models of ordering behaviour, fitted with Spark."""
