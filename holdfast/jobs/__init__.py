"""Restartable batch jobs that read input tables and write their results to a workspace."""
