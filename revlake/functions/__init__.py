"""Column expressions for text, paths, version labels and timestamps. All of them run in the JVM."""
