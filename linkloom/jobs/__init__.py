"""File-based batch jobs. Run them from the command line with ``python -m linkloom``.

Each job validates its paths before doing any work and never overwrites existing output. Invalid
records are quarantined, with the rejection reason, in a ``_rejects`` directory under its output.
"""
