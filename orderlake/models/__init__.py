"""Staging models and the star schema, defined as lazy DataFrame transformations."""
