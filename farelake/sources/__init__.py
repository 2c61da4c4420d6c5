"""Readers for landed files, the live feed, reference data and directories of input tables."""
