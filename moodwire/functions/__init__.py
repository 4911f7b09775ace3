"""Column expressions that are evaluated entirely in the JVM and do not trigger Spark jobs."""
