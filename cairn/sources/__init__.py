"""Readers: file loaders, the stored tables and uploaded files held as text."""
