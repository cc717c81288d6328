"""Predefined jobs and reports. Each report takes a SparkSession and the folder containing the landed tables."""
