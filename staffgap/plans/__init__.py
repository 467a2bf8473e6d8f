"""End-to-end jobs: each reads the export tables from a folder and returns a
DataFrame (a lazy plan) for one report or diagnostic."""
