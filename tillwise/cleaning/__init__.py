"""Cleaning, reconciliation and auditing of raw tables and external exports."""
