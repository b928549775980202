"""Reports, cleaners, window analyses and benchmarking operators."""
