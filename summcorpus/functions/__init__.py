"""Column expressions; all run inside the JVM, none calls Python per row."""
