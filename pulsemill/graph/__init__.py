"""Algorithms on the social graph built from the message log."""
