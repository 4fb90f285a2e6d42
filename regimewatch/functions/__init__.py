"""Native column expressions. Each takes column names and runs in Spark's generated code, without UDFs."""
