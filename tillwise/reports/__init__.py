"""The ten standard reports on the raw operational tables."""
