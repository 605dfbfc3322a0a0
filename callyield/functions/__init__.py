"""Column expressions, all of which run inside the JVM."""
