"""Readers for relational source tables and record logs."""
