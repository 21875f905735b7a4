"""Readers of the tables and streams the jobs consume."""
