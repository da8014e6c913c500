"""Strength of schedule, head-to-head records and streaks."""
