"""Scalar column helpers: exact rounded ratios, period labels and UTC time arithmetic."""
