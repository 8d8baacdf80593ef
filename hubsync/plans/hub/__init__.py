"""Flattened, typed views of nested hub records, and the hub store that imports write to."""
