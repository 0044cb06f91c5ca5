"""PySpark jobs for classification pipelines: ingestion, profiling, preprocessing, training, scoring and evaluation."""

__version__ = "0.1.0"
