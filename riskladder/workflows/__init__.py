"""End-to-end workflows for data profiling, data preparation, model training and comparison, and scoring."""
