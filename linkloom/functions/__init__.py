"""Column expressions shared by the readers and operators. All of them run inside the JVM."""
