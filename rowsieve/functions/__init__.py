"""Column expressions. They use built-in functions only, so rows never leave the JVM."""
