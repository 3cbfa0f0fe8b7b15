"""DataFrame-to-DataFrame transformations.

``hits`` is always a hit log: the seven required string columns plus ``hit_seq``, a unique sort key that gives
the arrival order. Monetary amounts stay exact decimals; ratios and shares are doubles.
"""
