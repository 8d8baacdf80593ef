"""Nightly pipeline that runs all four jobs."""
