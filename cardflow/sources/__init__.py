"""Readers for the landed topics, uploaded files and saved stores."""
