"""Credit risk grading on Spark, from raw loan applications to evaluated five-class models."""

__version__ = "0.1.0"
