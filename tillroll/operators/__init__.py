"""DataFrame-to-DataFrame analytics operators.

Each operator takes the typed order and/or line DataFrames plus a
:class:`tillroll.functions.scope.Scope` and returns a lazy DataFrame; nothing is
collected except a handful of scalars (a snapshot time, a support floor, quantile
edges, cluster centres).
"""
