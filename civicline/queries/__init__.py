"""Ready-made runs of every job and analysis over an exported data set.

Each is a function of a session and the data set's folder that returns a DataFrame. Runs that
store something do so in a scratch warehouse, so the data set itself is never changed.
"""
