"""Column expressions shared by the operators. Everything here stays JVM-side."""
