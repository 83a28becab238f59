"""Data models and analyses, implemented as DataFrame transformations."""
