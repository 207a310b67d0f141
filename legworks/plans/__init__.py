"""Loads of the processed zone: daily, gated, dry run, backfill, reloads and merges."""
