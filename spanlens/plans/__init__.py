"""End-to-end jobs: scheduled writes of derived tables and the per-folder report runners."""
