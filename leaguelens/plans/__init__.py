"""Composed jobs: each reads the tables of a folder and returns or writes a result."""
