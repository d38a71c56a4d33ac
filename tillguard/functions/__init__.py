"""Column expressions for amounts, timestamps, names and file paths. All run natively in the JVM."""
