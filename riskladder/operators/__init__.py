"""DataFrame operators: profiling, banding, feature preparation, sampling and evaluation."""
