"""Incremental flows, the updates that run them and the tables they maintain."""
