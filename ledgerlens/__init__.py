"""ledgerlens: retail invoice analytics as Spark DataFrame jobs.

The package turns raw invoice lines into clean sales lines, a star schema and
a set of customer analyses (revenue trends, customer value, RFM segments,
cohorts, retention, churn and revenue leakage).  Every analysis is a function
from DataFrames to a DataFrame; `ledgerlens.plans.jobs` wraps each one as a job
that reads the tables from a folder.
"""

__version__ = "0.1.0"
