"""Readers for the event logs and their text exports, and storage for job output."""
