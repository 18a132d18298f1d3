"""Column expressions shared by the operators (JVM built-ins only)."""
