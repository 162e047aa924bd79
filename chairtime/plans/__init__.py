"""End-to-end jobs. Each public job takes ``(spark, root)``, reads the tables
under ``root`` and returns its result as a DataFrame."""
