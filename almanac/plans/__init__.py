"""Scheduled jobs. Each takes inputs and a store, and writes tables and reports."""
