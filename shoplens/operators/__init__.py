"""Reusable distributed operators: checked-broadcast joins, global positions, tiles and running totals."""
