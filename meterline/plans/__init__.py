"""Composite dataflows: layers written and read back, and the jobs over the data folder."""
