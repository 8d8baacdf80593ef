"""Operators that turn a table of raw documents into training data for language models.

Each module implements one operator and documents its algorithm. ``queries`` runs them on an export.
"""
