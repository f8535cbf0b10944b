"""Distributor churn analytics on Spark: from raw invoice lines to features, models and alerts."""
