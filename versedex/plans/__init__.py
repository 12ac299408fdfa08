"""Named jobs over the lyric library's tables.

Each job takes a session and the folder holding the tables, reads what it
needs, and returns its result as a DataFrame; jobs that publish a table write
it under the session's shared checkpoint folder first and return what they
published.
"""
