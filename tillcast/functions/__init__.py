"""Column expressions. String arguments are column names or SQL expressions; everything runs in the JVM."""
