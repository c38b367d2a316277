"""Readers that load extracts, feeds, databases and legacy text files as typed DataFrames."""
