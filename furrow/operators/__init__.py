"""DataFrame transformations for sensor readings. They write no output and accept string or native timestamps."""
