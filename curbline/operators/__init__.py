"""DataFrame-to-DataFrame transformations.

Operators never take a path, and most are lazy. Those that reuse an intermediate result, or need its size,
materialize it eagerly in the shared workspace directory; see ``sources.workspace``.
"""
