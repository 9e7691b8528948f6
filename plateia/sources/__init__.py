"""Readers for the session feed, the raw drops and the film-catalogue side tables."""
