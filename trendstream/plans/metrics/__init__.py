"""Statistics over the sensor readings of broker clients."""
