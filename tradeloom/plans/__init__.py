"""Execution planning utilities: broadcast joins, materialization and concurrent job submission."""
