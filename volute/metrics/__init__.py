"""Semantic layer for slicing named metrics by named dimensions without double counting."""
