"""End-to-end jobs: loads, extractions, replays, upgrades and exports."""
