"""JVM-native column expressions for parsing, casting and reshaping individual values."""
