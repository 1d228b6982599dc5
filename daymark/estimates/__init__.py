"""Approximate metrics from small mergeable sketches, for quick checks between exact reports."""
