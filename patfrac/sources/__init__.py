"""Inputs and outputs: table folders, delimited inventor files, user SQL, staged and delivered outputs."""
