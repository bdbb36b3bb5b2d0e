"""CLI commands: functions that take a SparkSession followed by directory paths and options."""
