"""Reading and writing topics, line files and tables."""
