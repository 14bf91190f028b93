"""Column expressions. All use Spark built-ins, so they run inside the JVM."""
