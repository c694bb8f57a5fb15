"""Lazy DataFrame transformations for the load, shared by batch and streaming jobs."""
