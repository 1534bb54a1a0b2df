"""Models trained on sensor readings. Training uses Spark aggregates or MLlib, never rows collected to the driver."""
