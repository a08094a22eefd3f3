"""Jobs: each reads the pipeline's tables from a folder and returns a DataFrame.

A job is what a scheduler runs.  Jobs that store tables write them under a
fresh folder inside the session's shared checkpoint folder and return the
stored table read back.
"""
