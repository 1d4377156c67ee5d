"""Column-level helpers: dates, codes and hashing, all built from Spark SQL functions."""
