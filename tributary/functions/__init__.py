"""Column expressions.  Everything here returns a ``Column`` built from
Spark's own functions, so it stays inside the JVM and whole-stage codegen;
the only Python helpers are vectorised pandas UDFs for Unicode rules Spark
does not have (normalisation forms, case folding, UTF-8 error positions)."""
