"""Analytical views for reporting tools."""
