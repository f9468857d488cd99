"""Dashboard serving layer: feeds, roll-ups based on athlete settings, and reps with athlete overrides applied."""
