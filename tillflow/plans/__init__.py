"""The jobs: each takes a session and the folder holding the extract and stored tables."""
