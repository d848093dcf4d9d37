"""Column expressions built from Spark's own functions (JVM-side, inside whole-stage codegen)."""
