"""Warehouse jobs and reports as pure DataFrame functions."""
