"""Reusable physical-plan shapes: bucketed per-key windows and global ranks."""
