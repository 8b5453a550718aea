"""Boosted-tree risk models: fitting with MLlib, calibrating, storing, scoring and explaining."""
