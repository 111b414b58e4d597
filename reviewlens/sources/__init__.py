"""Reading review tables, landed text files and catalog tables."""
