"""Gravity equations and predictive models.

Observations stay on the executors. Spark aggregates them into cross-product sums, whose size depends only on
the model, and only those sums are collected to the driver for solving.
"""
