"""Data quality audits for missing or duplicate files and rows, and shifted or misspelt values."""
