"""Profiling, preparation, model and log operators over DataFrames."""
