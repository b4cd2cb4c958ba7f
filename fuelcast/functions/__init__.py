"""Column expressions for timestamps, geospatial data, JSON and error metrics. All run natively in the JVM."""
