"""Denormalized tables with readable names for analysts: one per option set, program and data set."""
