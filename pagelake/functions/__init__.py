"""JVM-native column expressions for dates, cells, request parameters and response codes."""
