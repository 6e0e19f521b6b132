"""Column functions that use only Spark built-ins, so they also work on streaming DataFrames."""
