"""Column expressions for the catalogue's text formats, built from Spark built-ins."""
