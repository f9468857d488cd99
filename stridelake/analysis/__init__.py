"""Analytical queries over the marts for athletes and coaches."""
