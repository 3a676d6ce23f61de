"""Named jobs: each takes a session and the folder holding the landed tables
and returns its result as a DataFrame."""
