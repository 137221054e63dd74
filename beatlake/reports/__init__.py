"""Incident reports by time period, offence type, location and victim demographics."""
