"""Whole analyses: jobs over a folder of song files and queries over song tables."""
