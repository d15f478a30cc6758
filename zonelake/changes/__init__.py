"""Change processing for loaded data: upserts, version history and claim corrections."""
