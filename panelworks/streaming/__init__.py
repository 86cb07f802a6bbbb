"""Incremental jobs over an arriving event log, restartable from checkpoints."""
