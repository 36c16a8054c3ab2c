"""Text corpus and embedding preprocessing for model training.

Each operator reads only the columns passed to it by name, so extra columns never cause name
collisions. Nothing else in the library depends on this subpackage.
"""
