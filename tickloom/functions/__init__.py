"""Column expression helpers that take column names or SQL expressions and are evaluated in the JVM."""
