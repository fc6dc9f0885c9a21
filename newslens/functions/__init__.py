"""Column expressions: everything here runs inside the JVM, in codegen where Spark can."""
