"""Demand, reorder points and stock-out risk."""
