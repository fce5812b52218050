"""Command-line jobs; run ``python -m fathom.jobs --help``."""
