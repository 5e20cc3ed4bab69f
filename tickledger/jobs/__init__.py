"""Batch jobs that apply operators to stored data and run integrity checks on their output."""
