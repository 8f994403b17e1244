"""Product similarity and recommendations from purchase history."""
