"""Loan default scoring and champion/challenger retraining on Spark."""

__version__ = "0.2.0"
