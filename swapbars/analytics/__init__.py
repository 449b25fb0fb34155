"""DataFrame transformations for price, market, pool, trader and token analytics.

Window functions over a series run on bars, so partition size is bounded by the time range. Ordered
processing of individual trades goes through ``scale.ordered``.
"""
