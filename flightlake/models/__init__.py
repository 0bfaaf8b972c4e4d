"""Models trained on the stored air traffic data."""
