"""End-to-end jobs. Each takes a SparkSession and the directory of input tables, and returns its result."""
