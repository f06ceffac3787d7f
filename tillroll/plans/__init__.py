"""Batch jobs: read the shop tables, run one report, write its result table."""
