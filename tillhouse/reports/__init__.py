"""Dashboard reports. Each takes a star schema and reads from stored marts when available."""
