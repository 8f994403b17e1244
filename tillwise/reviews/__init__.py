"""Review verification and text analysis."""
