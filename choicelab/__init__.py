"""Paired-choice survey analytics on Spark.

Responses of a survey in which people choose which of two panels a driverless car
should spare are turned into preference shares per country (or any other group),
respondent profiles and statistical comparisons between groups of countries.
Every operator is a function from DataFrames to a DataFrame built from Spark's own
functions, so the same plans run on a laptop and on a cluster.
"""

__version__ = "0.1.0"
