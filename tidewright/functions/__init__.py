"""Column expressions for times, currents and positions. All of them run inside the JVM."""
