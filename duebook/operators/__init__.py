"""DataFrame-to-DataFrame building blocks.

Each is written for data in which a single key may hold a third of all rows: it either reduces a
key's rows before the shuffle or splits them over many tasks.
"""
