"""Data sources: city source definitions, portal pages, landed files and typed tables."""
