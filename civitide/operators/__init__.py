"""DataFrame-to-DataFrame transformations.

The top-level modules are general-purpose building blocks that preserve parallelism under key
skew. The subpackages contain domain-specific logic.
"""
