"""Column expressions for names, URLs, HTML and codes."""
