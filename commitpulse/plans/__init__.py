"""Whole batch jobs: each reads the tables from a folder and composes operators."""
