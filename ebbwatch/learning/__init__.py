"""Churn classifiers, hyperparameter tuning and model explanations.

Rows stay on the executors. Spark aggregates their statistics or shuffles them into groups of bounded size, and
only the aggregates and fitted parameters are collected to the driver.
"""
