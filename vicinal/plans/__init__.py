"""Reusable query plan patterns: size-checked broadcasts, skew-safe joins, tiling and ranking."""
