"""Reusable DataFrame transformations that avoid data skew from hot keys."""
