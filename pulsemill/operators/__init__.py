"""Core analytics, implemented as lazy DataFrame transformations."""
