"""Customer analytics: segments, activity, sessions, profiles and ML models."""
