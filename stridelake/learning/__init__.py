"""Machine learning models fitted to athlete data. Each is trained and applied in Spark."""
