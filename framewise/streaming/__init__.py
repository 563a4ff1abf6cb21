"""Live versions of the profiles, fills and duplicate checks on arriving data."""
