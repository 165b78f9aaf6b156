"""Column-level helpers built only from Spark's JVM-side functions (whole-stage codegen friendly)."""
