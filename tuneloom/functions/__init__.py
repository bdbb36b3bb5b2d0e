"""Column expressions for text, time, JSON and seeded random values. All run in the JVM."""
