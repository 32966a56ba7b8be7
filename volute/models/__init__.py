"""Machine learning models trained on fleet history to complement the fixed rules."""
