"""Tables extracted from technicians' free-text service reports."""
