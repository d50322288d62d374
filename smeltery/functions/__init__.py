"""Column expressions for parsing and cleaning raw strings. All of them run in the JVM."""
