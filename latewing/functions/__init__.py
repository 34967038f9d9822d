"""Column-level helpers; everything here builds JVM-side expressions."""
