"""Column expressions for timestamps, numbers and text. All of them run inside the JVM."""
