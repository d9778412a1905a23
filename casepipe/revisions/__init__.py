"""Merge case revisions and bed capacity updates into stored tables, and analyze their impact."""
