"""Writers: JSON Lines folders and keyed topic messages."""
