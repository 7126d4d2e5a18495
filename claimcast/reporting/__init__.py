"""Reporting on the stored outputs of previous runs, for any number of runs at once."""
