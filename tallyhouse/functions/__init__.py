"""Column expressions for text, dates and exact arithmetic. All run natively in the JVM, without Python UDFs."""
