"""Batch jobs that load reports from the landing zone through the lake into the warehouse."""
