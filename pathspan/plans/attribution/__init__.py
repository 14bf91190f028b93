"""Load position-based attribution from report pages and paths, and audit its inputs."""
