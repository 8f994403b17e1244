"""Generic, skew-tolerant DataFrame operators with no retail-specific logic."""
