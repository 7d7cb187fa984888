"""JVM implementation of the geometry functions: a small JAR wrapping the JTS library bundled with Spark."""
