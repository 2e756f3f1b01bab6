"""Column-level expressions used by the operators; all stay JVM-side."""
