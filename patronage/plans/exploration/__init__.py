"""Exploratory data analysis: profiles, distributions and samples."""
