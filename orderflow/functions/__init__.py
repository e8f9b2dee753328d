"""Column expressions for parsing dirty data. All run natively in the JVM and none raises on invalid input."""
