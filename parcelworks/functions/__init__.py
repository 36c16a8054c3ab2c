"""Column expressions that use only built-in Spark SQL functions and never trigger a Spark job."""
