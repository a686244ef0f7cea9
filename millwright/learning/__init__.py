"""Model fitting. Spark partitions the work and merges the results; NumPy does the computation within each task."""
