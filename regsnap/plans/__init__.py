"""Whole jobs: compose operators over the input tables of a folder."""
