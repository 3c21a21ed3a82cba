"""The zone adjacency graph and its spatial weights matrix W.

``edges`` always refers to a symmetric edge list ``(src, dst)`` with each pair of neighbours once in each direction.
W is row-standardised: each of a zone's neighbours has weight 1 / degree, and an isolated zone has a row of zeros.
"""
