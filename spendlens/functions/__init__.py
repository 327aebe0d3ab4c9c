"""Column expressions: KPIs, exact arithmetic and calendar helpers. All run inside the JVM."""
