"""End-to-end stages of the rating study, written to a resumable stage store."""
