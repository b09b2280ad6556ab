"""Column expressions shared by all layers. All run natively in the JVM, with no UDFs."""
