"""End-to-end jobs: daily refresh, failure recovery and warehouse data exchange."""
