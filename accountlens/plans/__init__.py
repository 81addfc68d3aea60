"""Transformations shared across jobs: account attributes, lifecycle dates and product usage."""
