"""Composed jobs: each reads the raw input tables of a folder and runs one whole step or cycle."""
