"""Readers for the dump formats.

Each format has a ``parse_*`` function for lines that are already in a DataFrame and a ``read_*``
function for files. Both return a :class:`~linkloom.sources.lines.ParseResult` containing the typed
rows and the rejected records with their rejection reasons.
"""
