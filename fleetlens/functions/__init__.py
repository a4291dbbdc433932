"""Column expressions. All of them run in the JVM and none depends on the session time zone."""
