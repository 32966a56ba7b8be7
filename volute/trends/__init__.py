"""Time-series analysis of sensor readings: recent values, trends, early warnings and normal ranges."""
