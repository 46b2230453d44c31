"""Readers of the input tables and files, and writers of the output datasets."""
