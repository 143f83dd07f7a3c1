"""DataFrame operators: imputation, profiling, analytics, sketches, search, ML."""
