"""Movie-catalog analytics on Spark: landing, star schema, quality checks, profiles and analyses."""
