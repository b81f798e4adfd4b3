"""Spark-native cleansing, fraud statistics and incremental loads for mobile-money transactions."""
