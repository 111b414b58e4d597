"""Writing analysis results as text part files and tables."""
