"""Spark jobs that load data into a health-information hub and report on it.

The hub receives learners, test results and course uptake from a learning system, and monthly
facility values from national servers. See README.md for the jobs and how to run them.
"""

__version__ = "0.1.0"
