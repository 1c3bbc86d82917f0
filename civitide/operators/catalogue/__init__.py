"""A unified catalogue across multiple open-data portals.

The input is harvested data: *visits*, each recording a package and its position in a portal's
listing, and *replies*, the portals' responses to other API calls. The output is a graph of sites,
organizations, packages, licenses and resources. An entity is identified by its type and a qualified
name that includes its parents' names, so references can be computed without a lookup.
"""
