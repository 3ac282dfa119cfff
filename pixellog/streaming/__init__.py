"""Live versions of the counts over log files landing in a folder."""
