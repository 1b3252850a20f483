"""Column expressions for dates, money, names and CSV fields. All run in the JVM (no Python UDFs)."""
