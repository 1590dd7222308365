"""Batch jobs: each reads its inputs, runs operators and writes into a workspace."""
