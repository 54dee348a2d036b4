"""Client analysis jobs: profiles, sessions and the requests that precede errors."""
