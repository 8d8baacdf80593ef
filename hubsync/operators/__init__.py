"""Reusable DataFrame operators for building jobs. All of them stay parallel under key skew."""
